"""Packing of token sequences: documents are cut into pieces and laid into sequences of fixed capacity.

How pieces combine depends only on how many there are of each length, and
there are no more lengths than the capacity. So the plan is made from that
small histogram by exact-complement hashing: sums of one, two and three
available lengths are looked up by the gap that they fill exactly, and what
can't fill a gap exactly is placed by best fit. Pieces then find their place
by their rank among the pieces of their length, without a global order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliolake.llm.stored import stored
from foliolake.llm.token_ids import encoder, read_ranks
from foliolake.workspace import read_table

CAPACITY = 2048
END_ID = b"\0\0\0\0"

#: Pieces of one length are ranked in this many parts, so that a frequent length isn't ranked by one task.
RANK_PARTS = 128

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(documents: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document's token ids with id 0 at the end.

    Only documents longer than ``capacity`` are cut; all pieces but the first
    are then full. A null text counts as empty, so it is the end id alone.
    """
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value).ids
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1], strict=True):
                ids = encode(text.as_py() or "") + END_ID
                n = len(ids) // 4
                start, end = 0, (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    rows.append((doc_id, piece, start, end - start, zlib.crc32(memoryview(ids)[4 * start : 4 * end])))
                    start, end = end, end + capacity
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=PIECES.replace(",", "").split()[::2])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


class Group(NamedTuple):
    """``times`` sequences that each hold pieces of these lengths, in this order."""

    lengths: list[int]
    times: int


def complements(gap: int, left: np.ndarray, parts: int) -> Iterator[list[int]]:
    """Combinations of ``parts`` available lengths that sum to ``gap``, largest first."""
    if parts == 1:
        if gap < len(left) and left[gap]:
            yield [gap]
        return
    if parts == 2:
        small = np.arange(1, gap // 2 + 1)
        fits = small[(left[small] > 0) & (left[gap - small] > 0)]
        yield from ([gap - int(s), int(s)] for s in fits)
        return
    for large in np.flatnonzero(left[: max(0, gap - 1)])[::-1]:
        if 3 * large < gap:
            return
        for pair in complements(gap - int(large), left, 2):
            if pair[0] <= large:
                yield [int(large), *pair]


def plan_groups(counts: np.ndarray, capacity: int) -> list[Group]:
    """Sequences for ``counts[length]`` pieces of each length from 1 to ``capacity``."""
    left, groups = counts.astype(np.int64).copy(), []

    def take(lengths: list[int]) -> None:
        need = np.bincount(lengths, minlength=len(left))
        used = np.flatnonzero(need)
        times = int((left[used] // need[used]).min())
        if times:
            left[used] -= times * need[used]
            groups.append(Group(lengths, times))

    take([capacity])
    for parts in (1, 2, 3):
        for length in range(capacity - 1, 0, -1):
            if left[length]:
                for others in complements(capacity - length, left, parts):
                    take([length, *others])
                    if not left[length]:
                        break
    # Best fit for the rest, longest first: open groups by the room they have left.
    room: dict[int, list[Group]] = {}
    for length in range(capacity, 0, -1):
        n = int(left[length])
        while n:
            gap = min((g for g in room if g >= length), default=None)
            if gap is None:
                fit = min(capacity // length, n)
                new = Group([length] * fit, n // fit)
            else:
                group = room[gap].pop()
                if not room[gap]:
                    del room[gap]
                new = Group([*group.lengths, length], min(n, group.times))
                if group.times > new.times:
                    room.setdefault(gap, []).append(Group(group.lengths, group.times - new.times))
            n -= new.times * (new.lengths.count(length) if gap is None else 1)
            room.setdefault(capacity - sum(new.lengths), []).append(new)
    return groups + [g for opened in room.values() for g in opened]


def places(groups: list[Group], capacity: int) -> tuple[np.ndarray, ...]:
    """Arrays (length and first rank as one key, first sequence, offset), sorted by key."""
    next_rank, rows, sequence = np.zeros(capacity + 1, np.int64), [], 0
    for group in groups:
        offset = 0
        for length in group.lengths:
            rows.append((length << 48 | int(next_rank[length]), sequence, offset))
            next_rank[length] += group.times
            offset += length
        sequence += group.times
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 3).T)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; sequences are filled from 0 without gaps.

    ``pieces`` has the columns of ``cut_pieces``, lengths from 1 to
    ``capacity``. Repeated rows get places of their own. The histogram that
    the plan is made from has at most ``capacity * RANK_PARTS`` rows.
    """
    parted = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).cast("int"))
    parts = parted.groupBy("length", "part").count().toPandas().sort_values(["length", "part"])
    counts = np.bincount(parts["length"], parts["count"], capacity + 1).astype(np.int64)
    # Rank of each part's first piece within its length.
    firsts = np.zeros((capacity + 1) * RANK_PARTS, np.int64)
    firsts[parts["length"] * RANK_PARTS + parts["part"]] = parts.groupby("length")["count"].cumsum() - parts["count"]
    keys, sequences, offsets = places(plan_groups(counts, capacity), capacity)
    plan = pieces.sparkSession.sparkContext.broadcast((firsts, keys, sequences, offsets))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        firsts, keys, sequences, offsets = plan.value
        for batch in batches:
            if batch.num_rows:
                length, part, rank = (batch[c].to_numpy() for c in ("length", "part", "rank"))
                key = length << 48 | (firsts[length * RANK_PARTS + part] + rank - 1)
                at = np.searchsorted(keys, key, "right") - 1
                columns = [*batch.columns[:-2], pa.array(sequences[at] + key - keys[at]), pa.array(offsets[at])]
                yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-2], "sequence_id", "offset"])

    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start")
    ranked = parted.withColumn("rank", F.row_number().over(order).cast("long"))
    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, tokenizer_dir: str | None = None) -> DataFrame:
    """Cut and pack all documents; see ``cut_pieces`` and ``pack_pieces``. No documents give no rows."""
    return pack_pieces(stored(cut_pieces(documents, capacity, tokenizer_dir), "pieces"), capacity)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every stored document into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
