"""Near-duplicate embeddings by exact cosine similarity, compared tile by tile.

Vectors of one label are ordered along the corpus's first principal component
and cut into tiles. Two tiles are compared only if their leading coordinates
come close enough. Within a pair of tiles, products are summed over the
leading components first; the norms of what is left bound the rest, so the
comparison stops as soon as no pair can reach the threshold.

Tile pairs are rows that Spark spreads over the cluster, so a label that holds
a large share of all vectors becomes many tasks. A pair of tiles reports link
counts and one link from each vector to the smallest it reaches there, never
the linked pairs themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.llm.stored import stored
from foliolake.operators.components import connected_components
from foliolake.workspace import read_table

TILE_ROWS = 1024
#: Principal components that bound the distance of tiles.
BOX_DIMENSIONS = 4
#: Components added between two checks of the bound.
STEP = 16
ROUNDING = 1e-9

TILES = "tile string, label long, size int, ids array<long>, vectors array<float>, low array<double>, high array<double>"


def _unit(components: pa.Array, size: int) -> np.ndarray:
    rows = components.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def principal_axes(vectors: DataFrame, size: int) -> np.ndarray:
    """Axes (columns) of the unit vectors of one size, by falling spread."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                unit = _unit(batch["embedding"].flatten(), size)
                total += unit.T @ unit
        at = np.arange(size * size)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], names=["at", "value"])

    parts = vectors.where(F.size("embedding") == size).select("embedding").mapInArrow(moments, "at long, value double")
    sums = parts.groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").toPandas()["value"].to_numpy()
    if not len(sums):
        return np.eye(size)
    return np.linalg.eigh(sums.reshape(size, size))[1][:, ::-1].copy()


def cut_tiles(vectors: DataFrame, axes: dict[int, np.ndarray]) -> DataFrame:
    """Tiles of at most ``TILE_ROWS`` vectors of one label and size, close in their first component."""
    shared = vectors.sparkSession.sparkContext.broadcast(axes)

    def first_component(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = np.zeros(batch.num_rows)
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes):
                rows = np.flatnonzero(sizes == size)
                first[rows] = _unit(batch["embedding"].take(pa.array(rows)).flatten(), int(size)) @ shared.value[int(size)][:, 0]
            yield batch.append_column("first", pa.array(first))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, size = batch["label"].to_numpy(), batch["size"].to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(label) | np.diff(size)) + 1), batch.num_rows]
            rows = []
            for a, b in ((i, min(i + TILE_ROWS, e)) for s, e in zip(edges, edges[1:], strict=False) for i in range(s, e, TILE_ROWS)):
                part, n = batch.slice(a, b - a), int(size[a])
                box = _unit(part["embedding"].flatten(), n) @ shared.value[n][:, :BOX_DIMENSIONS]
                ids = part["vec_id"].to_numpy()
                rows.append({
                    "tile": f"{ids[0]}:{n}", "label": int(label[a]), "size": n, "ids": ids,
                    "vectors": part["embedding"].flatten().to_numpy(zero_copy_only=False), "low": box.min(0), "high": box.max(0),
                })
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([
                ("tile", pa.string()), ("label", pa.int64()), ("size", pa.int32()), ("ids", pa.list_(pa.int64())),
                ("vectors", pa.list_(pa.float32())), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
            ]))

    columns = "vec_id long, label long, size int, embedding array<float>"
    placed = vectors.select("vec_id", "label", "size", "embedding").mapInArrow(first_component, f"{columns}, first double")
    ordered = placed.repartitionByRange("label", "size", "first", "vec_id").sortWithinPartitions("label", "size", "first", "vec_id")
    return ordered.drop("first").mapInArrow(cut, TILES)


def links_between(a: np.ndarray, b: np.ndarray, rotated: tuple[np.ndarray, np.ndarray], least: float) -> np.ndarray:
    """Which rows of ``a`` and ``b`` (unit vectors) have a cosine of ``least`` or more, as a boolean matrix."""
    ra, rb = rotated
    left = [np.sqrt(np.cumsum((r * r)[:, ::-1], axis=1)[:, ::-1]) for r in rotated]
    products = np.zeros((len(a), len(b)))
    for start in range(0, a.shape[1], STEP):
        stop = start + STEP
        products += ra[:, start:stop] @ rb[:, start:stop].T
        if stop >= a.shape[1]:
            break
        open_pairs = products + np.outer(left[0][:, stop], left[1][:, stop]) >= least - ROUNDING
        n_open = np.count_nonzero(open_pairs)
        if not n_open:
            return open_pairs
        if n_open < open_pairs.size // 64:  # few are left: finish these alone
            i, j = np.nonzero(open_pairs)
            open_pairs[i, j] = np.einsum("ij,ij->i", a[i], b[j]) >= least
            return open_pairs
    return a @ b.T >= least


def smallest_reached(links: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For both sides of a link matrix, the smallest id that each row reaches through links."""
    none = np.iinfo(np.int64).max
    a, b = ids_a.copy(), ids_b.copy()
    while True:
        new_b = np.minimum(b, np.where(links, a[:, None], none).min(axis=0))
        new_a = np.minimum(a, np.where(links, new_b[None, :], none).min(axis=1))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def find_duplicates(embeddings: DataFrame, least: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) for every vector.

    Two vectors link when their labels are equal and their cosine is ``least``
    or more. Vectors with a null label, of different length, null, empty, zero
    or with a null or non-finite component link with nothing. ``component_id``
    is the smallest key reachable through links. Keys must be unique.
    """
    rows = embeddings.select(F.col(key).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<float>").alias("embedding"))
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("label").isNotNull() & ~odd & F.exists("embedding", lambda x: x != 0)).withColumn("size", F.size("embedding"))
    sizes = [r["size"] for r in usable.select("size").distinct().collect()]
    axes = {n: principal_axes(usable, n) for n in sizes}
    tiles = stored(cut_tiles(usable, axes), "vector-tiles")
    shared = embeddings.sparkSession.sparkContext.broadcast(axes)

    boxes = tiles.select("tile", "label", "size", "low", "high")
    other = boxes.select(*[F.col(c).alias(f"{c}_b") for c in boxes.columns])
    apart = lambda k: F.greatest(
        F.coalesce(F.get("low", F.lit(k)) - F.get("high_b", F.lit(k)), F.lit(0.0)),
        F.coalesce(F.get("low_b", F.lit(k)) - F.get("high", F.lit(k)), F.lit(0.0)), F.lit(0.0),
    )
    near = sum(apart(k) * apart(k) for k in range(BOX_DIMENSIONS)) <= 2 - 2 * least + ROUNDING
    same = (F.col("label") == F.col("label_b")) & (F.col("size") == F.col("size_b")) & (F.col("tile") <= F.col("tile_b"))
    pairs = boxes.join(other, same & near).select("tile", "tile_b")
    content = tiles.select("tile", "size", "ids", "vectors")
    pairs = pairs.join(content, "tile").join(content.select(F.col("tile").alias("tile_b"), F.col("ids").alias("ids_b"), F.col("vectors").alias("vectors_b")), "tile_b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                at = lambda name, row=row, batch=batch: batch[name][row].values
                size, one = batch["size"][row].as_py(), batch["tile"][row].equals(batch["tile_b"][row])
                ids_a, ids_b = at("ids").to_numpy(), at("ids_b").to_numpy()
                a, b = _unit(at("vectors"), size), _unit(at("vectors_b"), size)
                links = links_between(a, b, (a @ shared.value[size], b @ shared.value[size]), least)
                if one:
                    np.fill_diagonal(links, False)
                low_a, low_b = smallest_reached(links, ids_a, ids_b)
                sides = [(ids_a, links.sum(axis=1), low_a)] + ([] if one else [(ids_b, links.sum(axis=0), low_b)])
                for ids, n, low in sides:
                    linked = n > 0
                    yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(n[linked]), pa.array(low[linked])], names=["id", "n", "low"])

    pairs = pairs.repartition("tile", "tile_b")
    links = stored(pairs.select("tile", "tile_b", "size", "ids", "ids_b", "vectors", "vectors_b").mapInArrow(compare, "id long, n long, low long"), "vector-links")
    components = connected_components(links.select("id"), links.select(F.col("id").alias("src"), F.col("low").alias("dst")))
    found = links.groupBy("id").agg(F.sum("n").alias("n_links")).join(components, "id").withColumnRenamed("id", "vec_id")
    return rows.select("vec_id").join(found, "vec_id", "left").select(
        F.col("vec_id").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        (F.coalesce("component", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all stored embeddings."""
    return find_duplicates(read_table(spark, tables_dir, "embeddings"))
