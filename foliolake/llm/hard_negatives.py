"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Vectors become whole numbers, so that every score is an exact inner product.
Anchors and candidates are dealt into blocks that meet in pairs, one task
each: anchors meet the candidates of their own label to find their positives,
then all candidates to fill the score window below each positive. A pair of
blocks is multiplied by Strassen's recursion and keeps only its best few
scores per anchor; these short heaps are merged by Spark.

Every anchor is compared with every row, so the work grows with the number of
anchors times the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliolake.llm.stored import stored

#: Anchors and candidates that one task multiplies at most, on average.
ANCHORS, CANDIDATES = 1024, 2048
#: Matrices with a side of at most this are multiplied directly.
DIRECT = 32
NONE = np.iinfo(np.int64).min


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``; in floating point where no sum can leave its exact whole numbers, since that is much faster."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices by seven products of their quarters instead of eight.

    Odd sides are padded with zeros. Sums wrap around at 64 bits, so the
    result is exact whenever it fits, even if a sum on the way does not.
    """
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT:
        return _direct(a, b)
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    i, j, l = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :l], b[:j, l:], b[j:, :l], b[j:, l:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * l), np.int64)
    out[:i, :l], out[:i, l:] = p1 + p4 - p5 + p7, p3 + p5
    out[i:, :l], out[i:, l:] = p2 + p4, p1 - p2 + p3 + p6
    return out[:m, :n]


def best_columns(scores: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, columns) of each row's best score, then of its second best and so on; ties go to the first column.

    ``NONE`` marks what may not be chosen. ``scores`` is used up.
    """
    for _ in range(min(n, scores.shape[1])):
        columns = scores.argmax(axis=1)
        rows = np.flatnonzero(scores[np.arange(len(scores)), columns] != NONE)
        yield rows, columns[rows]
        scores[rows, columns[rows]] = NONE


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1)


def _in_blocks(anchors: DataFrame, rows: DataFrame, group: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare`` for every block of anchors with every block of rows that are equal in the ``group`` columns."""
    counted = rows.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / CANDIDATES).alias("n_blocks"))
    counted = counted.join(anchors.groupBy(*group).agg(F.ceil(F.count(F.lit(1)) / ANCHORS).alias("n_anchor_blocks")), group)
    place = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    keys = [*group, "anchor_block", "block"]
    left = anchors.join(counted, group).withColumn("anchor_block", place("n_anchor_blocks")).withColumn("block", every("n_blocks"))
    right = rows.join(counted, group).withColumn("block", place("n_blocks")).withColumn("anchor_block", every("n_anchor_blocks"))
    right = right.select(*[F.col(c).alias(c) for c in right.columns])  # else Spark takes both sides' columns for the same
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, schema)


def _first(heaps: DataFrame, by: list[str], n: int) -> DataFrame:
    """Merge heaps (..., other, score): the ``n`` best rows for each ``by``, with their rank."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "other")
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_negatives(
    embeddings: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95),
    scale: int = 256, key: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), longs but for ``rank``.

    Each component x counts as floor(``scale`` * x). ``is_anchor`` is a
    condition on the input's columns. An anchor's positives are the best
    ``positives`` other rows of its label; for each of them come the best
    ``negatives`` rows of other labels that score between ``window`` percent
    of the positive's score. Higher scores come first, ties by smaller key;
    where there are fewer rows, all come. No positive or no row in its window
    gives no row, and an empty table none at all.

    Rows with a null key or label, a null or empty vector, or a null or
    non-finite component take no part, nor do vectors so long that a score
    could leave 56 bits (components of about 2**28 after scaling). Vectors of
    different size never meet. Of rows that repeat a key, the one with the
    smallest label, then vector, counts. Other columns don't matter.
    """
    read = embeddings.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
    )
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    sound = read.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0) & ~odd)
    sound = sound.where(length * float(scale) ** 2 < 2.0**55)
    whole = sound.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select(
        "id", "row.label", "row.anchor", F.size("row.vector").alias("size"),
        F.transform("row.vector", lambda x: F.floor(x * scale)).alias("vector"),
    )
    rows = stored(whole, "whole-vectors")
    anchors = rows.where("anchor").drop("anchor")
    rows = rows.drop("anchor")

    def same_label(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")
        ids, others = left["id"].to_numpy(), right["id"].to_numpy()
        found = [np.zeros((0, 3), np.int64)]
        if len(ids) and len(others):
            scores = strassen(_matrix(left), _matrix(right).T)
            kept = scores.copy()
            kept[ids[:, None] == others] = NONE
            found += [np.stack([ids[r], others[c], scores[r, c]], axis=1) for r, c in best_columns(kept, positives)]
        return pa.table(dict(zip(("anchor_id", "other", "score"), np.concatenate(found).T, strict=True)))

    heaps = _in_blocks(anchors, rows, ["size", "label"], same_label, "anchor_id long, other long, score long")
    nearest = _first(heaps, ["anchor_id"], positives)
    # At most ``positives`` elements a row.
    nearest = nearest.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("other").alias("positives"), F.collect_list("score").alias("scores"))
    asking = stored(anchors.join(nearest, "id"), "anchors-with-positives")

    def other_label(left: pa.Table, right: pa.Table) -> pa.Table:
        right = right.sort_by("id")
        found = [np.zeros((0, 5), np.int64)]
        if left.num_rows and right.num_rows:
            ids, others = left["id"].to_numpy(), right["id"].to_numpy()
            scores = strassen(_matrix(left), _matrix(right).T)
            scores[left["label"].to_numpy()[:, None] == right["label"].to_numpy()] = NONE
            near = [left[c].combine_chunks() for c in ("positives", "scores")]
            starts, (who, of) = near[0].offsets.to_numpy(), (x.values.to_numpy() for x in near)
            for slot in range(positives):
                rows = np.flatnonzero(np.diff(starts) > slot)
                at = starts[rows] + slot
                low, high = -(-window[0] * of[at] // 100), window[1] * of[at] // 100
                fits = scores[rows]
                fits[(fits < low[:, None]) | (fits > high[:, None])] = NONE
                for r, c in best_columns(fits, negatives):
                    found.append(np.stack([ids[rows[r]], who[at[r]], of[at[r]], others[c], scores[rows[r], c]], axis=1))
        names = ("anchor_id", "positive_id", "positive_score", "other", "score")
        return pa.table(dict(zip(names, np.concatenate(found).T, strict=True)))

    schema = "anchor_id long, positive_id long, positive_score long, other long, score long"
    heaps = _in_blocks(asking, rows, ["size"], other_label, schema)
    return _first(heaps, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
