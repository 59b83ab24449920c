"""Token ids of a corpus in compact files that are decoded by table lookup.

Ids are replaced by their rank in the corpus, most frequent first, so that the
256 most frequent ones take one byte and nearly all others two. A code's bytes
lie apart from its length: every control byte holds the lengths of four codes,
which lets numpy decode a whole document without a loop over its ids.

A folder of token files holds three Parquet tables:

* ``documents``: (doc_id, file, start, n_tokens, control, data), in ascending
  doc_id order over all files; ``start`` counts the ids before it in its file;
* ``starts``: (file, first), the ids in all earlier files;
* ``vocabulary``: (id, rank, n), every id that occurs, with its count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliolake.llm.stored import stored
from foliolake.llm.token_ids import encoder, read_ranks
from foliolake.workspace import new_work_dir, read_table

END_ID = 2
#: Ids that a task codes at once, unless a single document has more.
AT_ONCE = 1 << 21

#: Lengths of the four codes behind each control byte, and the bits that a code of each length has.
LENGTHS = (np.arange(256, dtype=np.uint8)[:, None] >> np.array([0, 2, 4, 6], np.uint8) & 3) + 1
BITS = np.array([0, 0xFF, 0xFFFF, 0xFFFFFF, 0xFFFFFFFF], np.uint32)

CODED = "doc_id long, n_tokens long, control binary, data binary"


def _slots(n: np.ndarray) -> np.ndarray:
    """Where each code's length stands among the control bytes' fours, if every document begins a new byte."""
    fours = -(-n // 4)
    return np.arange(n.sum()) + np.repeat(4 * (np.cumsum(fours) - fours) - (np.cumsum(n) - n), n)


def pack_codes(codes: np.ndarray, n: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """(control, data) bytes for documents with ``n`` unsigned 32-bit codes each."""
    longer = (codes > 0xFF).astype(np.uint8) + (codes > 0xFFFF) + (codes > 0xFFFFFF)
    fours = np.zeros((int((-(-n // 4)).sum()), 4), np.uint8)
    fours.ravel()[_slots(n)] = longer
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    data = codes.astype("<u4").view(np.uint8).reshape(-1, 4)[np.arange(4) <= longer[:, None]]
    data_ends = np.concatenate([[0], np.cumsum(longer + 1, dtype=np.int64)])[np.cumsum(n)]
    return _binary(control, np.cumsum(-(-n // 4))), _binary(data, data_ends)


def unpack_codes(control: pa.Array, data: pa.Array, n: np.ndarray) -> np.ndarray:
    """All codes that ``pack_codes`` packed, one document after the other."""
    lengths = LENGTHS[_bytes(control)].ravel()[_slots(n)]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    content = np.concatenate([_bytes(data), np.zeros(3, np.uint8)])
    # Four bytes from every place of the data on, as one number each.
    windows = np.ndarray(len(content) - 3, "<u4", content, strides=(1,))
    return windows[starts] & BITS[lengths]


def _binary(content: np.ndarray, ends: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(content))])


def _bytes(column: pa.Array) -> np.ndarray:
    """The values of a binary column without nulls, joined."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """(rows, codes, codes per row) for portions of coded documents."""
    for batch in batches:
        portion = np.cumsum(batch["n_tokens"].to_numpy()) // AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(portion)) + 1).tolist(), batch.num_rows]
        for first, last in zip(edges, edges[1:], strict=False):
            if last > first:
                rows = batch.slice(first, last - first)
                n = rows["n_tokens"].to_numpy()
                yield rows, unpack_codes(rows["control"], rows["data"], n), n


def tokenize(documents: DataFrame, end_id: int = END_ID, tokenizer_dir: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, control, data): the ids of every text with ``end_id`` last, packed. A null text is empty."""
    ranks = documents.sparkSession.sparkContext.broadcast(read_ranks(tokenizer_dir))
    end = np.array([end_id], "<u4").tobytes()

    def coded(held: list[tuple[int, bytes]]) -> pa.RecordBatch:
        n = np.array([len(ids) // 4 for _, ids in held], np.int64)
        columns = pack_codes(np.frombuffer(b"".join(ids for _, ids in held), "<u4"), n)
        return pa.RecordBatch.from_arrays([pa.array([i for i, _ in held], pa.int64()), pa.array(n), *columns], names=["doc_id", "n_tokens", "control", "data"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, held, size = encoder(ranks.value).ids, [], 0
        for batch in batches:
            for doc_id, text in zip(batch[0], batch[1], strict=True):
                held.append((doc_id.as_py(), ids_of(text.as_py() or "") + end))
                size += len(held[-1][1])
                if size >= 4 * AT_ONCE:
                    yield coded(held)
                    held, size = [], 0
        if held:
            yield coded(held)

    return documents.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(encode, CODED)


def rank_ids(tokens: DataFrame) -> DataFrame:
    """(id, rank, n) of every id that occurs in ``tokens``, from the most frequent down; ties by id."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for _, ids, _ in _decoded(batches):
            found = np.bincount(ids, minlength=len(counts))
            found[: len(counts)] += counts
            counts = found
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])

    counted = tokens.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    # One task ranks the ids: there are no more than the vocabulary has.
    return counted.select("id", (F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"), "n")


def write_token_files(documents: DataFrame, path: str, end_id: int = END_ID, tokenizer_dir: str | None = None) -> None:
    """Write the token ids of all documents (doc_id, text) as token files to the new folder ``path``.

    Every document ends with ``end_id``, so an empty or null text has one id.
    Rows that repeat a doc_id follow one another, and a null doc_id comes
    first. No documents give empty tables.
    """
    spark = documents.sparkSession
    tokens = stored(tokenize(documents, end_id, tokenizer_dir), "token-ids", "zstd")
    rank_ids(tokens).write.parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary").toArrow()
    ranks = np.zeros(max(vocabulary["id"].to_pylist(), default=0) + 1, np.uint32)
    ranks[vocabulary["id"].to_numpy()] = vocabulary["rank"].to_numpy()
    shared = spark.sparkContext.broadcast(ranks)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, file = 0, TaskContext.get().partitionId()
        for rows, ids, n in _decoded(batches):
            starts = first + np.cumsum(n) - n
            first += len(ids)
            columns = [rows["doc_id"], pa.array(np.full(len(n), file, np.int32)), pa.array(starts), rows["n_tokens"], *pack_codes(shared.value[ids], n)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "file", "start", "n_tokens", "control", "data"])

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "control", "data")
    placed = ordered.mapInArrow(place, "doc_id long, file int, start long, n_tokens long, control binary, data binary")
    placed.write.parquet(f"{path}/documents", compression="zstd")
    files = spark.read.parquet(f"{path}/documents").groupBy("file").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # over one row per file
    files.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")).write.parquet(f"{path}/starts")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document.

    ``start`` counts the ids of all documents before it; ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """
    vocabulary = spark.read.parquet(f"{path}/vocabulary").toArrow().sort_by("rank")
    shared = spark.sparkContext.broadcast(vocabulary["id"].to_numpy().astype("<u4"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ranks, n in _decoded(batches):
            ids = _binary(shared.value[ranks].view(np.uint8), 4 * np.cumsum(n))
            yield pa.RecordBatch.from_arrays([rows["doc_id"], rows["start"], rows["n_tokens"], ids], names=["doc_id", "start", "n_tokens", "ids"])

    files = spark.read.parquet(f"{path}/documents").join(spark.read.parquet(f"{path}/starts"), "file")
    return files.select("doc_id", (F.col("first") + F.col("start")).alias("start"), "n_tokens", "control", "data").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids binary"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all stored documents as token files, and read back where each one lies and a checksum of its ids."""
    path = new_work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
