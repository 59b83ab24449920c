"""Exact Jaccard join of documents on their word 5-grams (shingles).

Two similar sets differ in few elements only. So the hashed universe of
shingles is cut into more segments than a pair may have differences, and some
segment must hold the same shingles in both documents. Documents that share a
segment's content are candidates; their whole sets are compared exactly.

* Size bands: the number of segments follows from the set size, so short and
  long documents get segments of a few shingles alike. A document near the
  next band is indexed there too.
* One-deletion neighbourhoods: a segment that is also indexed with each of its
  shingles left out may differ in one and counts for two.
* Cost-based allocation: each band has spare segments. A document indexes its
  fullest ones and leaves out as many of the emptiest as the guarantee allows,
  because unrelated documents share those. Bands of short documents, which
  have no full segments, buy the same freedom with neighbourhoods.

  A few segments more than the guarantee needs are indexed, so that similar
  documents must share several and a common passage alone makes no candidate.

Copies count as one document, and a document is first compared with one other
per shared segment. Only documents that are then still apart are paired in
full, so a large group of near copies costs no pairwise work. Each document
carries the parities of its shingles' hashed bits: two sets differ in at least
as many shingles as parities, so most pairs that are too far apart end there,
inside the join, and never meet as texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliolake.llm.stored import stored
from foliolake.llm.word_hashes import hash_words, mix
from foliolake.operators.components import connected_components
from foliolake.workspace import read_table

WORDS = 5
LEAST_PERCENT = 75
#: Each band holds set sizes up to this factor times its smallest.
BAND_RATIO = 2
#: What a segment key of fewer than two shingles costs, in other keys.
SHORT_KEY_COST = 30
#: Exact segments indexed beyond the guarantee; similar documents share as many more.
EXTRA_KEYS = 8
#: Shared segments from which the first comparison looks at a pair.
FIRST_LOOK = 3
KEYS_PER_PART = 1 << 21
#: Keys before its own that a row of the second comparison remembers.
EARLIER_KEYS = 8
#: Parities kept for a document, as longs of 64 bits.
PARITIES = [f"parity_{i}" for i in range(8)]
BAND_BITS = 6

PARTS = "part int, docs array<long>, n array<int>, keys array<long>"


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, distinct shingle hashes, sorted within each text, set sizes) for chunks of texts.

    A text of fewer than five words has one shingle, its whole sequence; one without words has none.
    """
    for first, words, lengths in hash_words(texts):
        ends = np.cumsum(lengths)
        n = np.where(lengths > 0, np.maximum(lengths - WORDS + 1, 1), 0)
        owner = np.repeat(np.arange(len(lengths)), n)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(ends - lengths, n)
        hashes = np.zeros(len(owner), np.uint64)
        for i in range(WORDS):
            inside = start + i < ends[owner]
            hashes[inside] = mix(hashes[inside] + words[start[inside] + i] + np.uint64(i + 1))
        order = np.lexsort([hashes, owner])
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(owner), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        yield first, hashes[new], np.bincount(owner[new], minlength=len(lengths))


def most_differences(size: int, other: int) -> int:
    """Elements that are in only one of two sets of these sizes, at most, if they are similar."""
    return (size + other) * (100 - LEAST_PERCENT) // (100 + LEAST_PERCENT)


@dataclass(frozen=True)
class Band:
    """Segments for pairs whose larger set has from ``low`` to ``high`` elements."""

    low: int
    high: int
    #: Segments that must match exactly, and segments that may differ in one element.
    exact: int
    deleting: int


def allocate(low: int, high: int) -> Band:
    """The cheapest split of a band into exact and deleting segments; its units exceed the possible differences."""
    most, best = most_differences(high, high), None
    for deleting in range((most + 1) // 2 + 1 if most < 16 else 1):
        for spare in (0, most // 8, most // 4):
            exact = most + 1 + spare - 2 * deleting
            if exact < 0 or exact + deleting == 0:
                continue
            written = max(0, most + 1 - 2 * deleting)
            mean = (low + high) / 2 / (exact + deleting)
            short = lambda k, mean=mean: math.exp(-mean) * sum(mean**i / math.factorial(i) for i in range(k))
            # The fullest exact segments are written: only what exceeds the spare ones can be short.
            n_short = max(0.0, exact * short(2) - (exact - written)) + deleting * (mean + 1) * short(3)
            cost = written + deleting * (mean + 1) + SHORT_KEY_COST * (n_short if exact + deleting > 1 else 0)
            if best is None or cost < best[0]:
                best = cost, Band(low, high, exact, deleting)
    # An odd number of differences may leave one deleting segment for all.
    return best[1] if best else Band(low, high, 0, (most + 2) // 2)


@cache
def band_of(number: int) -> Band:
    return allocate(BAND_RATIO**number, BAND_RATIO ** (number + 1) - 1)


def segment_keys(shingles: np.ndarray, size: int, number: int) -> np.ndarray:
    """The keys under which a set is indexed for pairs of one band."""
    band = band_of(number)
    partner = min(band.high, size * 100 // LEAST_PERCENT)
    segments = band.exact + band.deleting
    at = ((shingles >> np.uint64(20)) % np.uint64(segments)).astype(np.int64)
    order = np.argsort(at, kind="stable")
    at, content = at[order], mix(shingles[order])
    filled = np.bincount(at, minlength=segments)
    sums = np.zeros(segments, np.uint64)
    used = np.flatnonzero(filled)
    sums[used] = np.add.reduceat(content, (np.cumsum(filled) - filled)[used])
    salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(number << 40))
    keys = mix(sums + salt)
    fullest = np.lexsort([keys[: band.exact], -filled[: band.exact]])
    written = max(0, most_differences(size, partner) + 1 - 2 * band.deleting) + EXTRA_KEYS
    out = [keys[: band.exact][fullest[:written]], keys[band.exact :]]
    if band.deleting:
        without = at >= band.exact
        out.append(mix(sums[at[without]] - content[without] + salt[at[without]]))
    # The last bits name the band.
    return np.unique(np.concatenate(out)) >> np.uint64(BAND_BITS) << np.uint64(BAND_BITS) | np.uint64(number)


def index_keys(shingles: np.ndarray) -> np.ndarray:
    size = len(shingles)
    number = int(math.log2(size))
    keys = segment_keys(shingles, size, number)
    if size * 100 // LEAST_PERCENT > band_of(number).high:
        keys = np.concatenate([keys, segment_keys(shingles, size, number + 1)])
    return keys


def shared_segments(texts: DataFrame, n_shingles: int) -> DataFrame:
    """(key, id) for segment contents that several documents share.

    ``texts`` has one document of each set; together they have ``n_shingles``.
    """
    n_parts = max(16, math.ceil(n_shingles / 2 / KEYS_PER_PART))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for first, shingles, sizes in shingle_sets(batch["text"]):
                held = np.flatnonzero(sizes)
                if not len(held):
                    continue
                ends = np.cumsum(sizes)
                sets = [shingles[ends[i] - sizes[i] : ends[i]] for i in held]
                found = [index_keys(s) for s in sets]
                keys, owner = np.concatenate(found), np.repeat(np.arange(len(held)), [len(k) for k in found])
                part = (keys >> np.uint64(BAND_BITS)) % np.uint64(n_parts)
                order = np.argsort(part.astype(np.uint16) if n_parts < 65536 else part, kind="stable")
                keys, owner, part = keys[order], owner[order], part[order]
                rows = []
                for run in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(part)) + 1):
                    of = owner[run]
                    starts = np.flatnonzero(np.diff(of, prepend=-1))
                    who = of[starts]
                    rows.append((int(part[run[0]]), ids[first + held[who]], np.diff(starts, append=len(of)), keys[run].view(np.int64)))
                types = [pa.int32(), *map(pa.list_, (pa.int64(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=["part", "docs", "n", "keys"])

    def meet(table: pa.Table) -> pa.Table:
        docs, n, keys = (table[c].combine_chunks().flatten().to_numpy() for c in ("docs", "n", "keys"))
        owner = np.repeat(docs, n)
        order = np.lexsort([owner, keys])
        keys, owner = keys[order], owner[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])
        keys, owner = keys[new], owner[new]
        same = np.zeros(len(keys) + 1, bool)
        same[1:-1] = keys[1:] == keys[:-1]
        shared = same[1:] | same[:-1]
        return pa.table({"key": keys[shared], "id": owner[shared]})

    return texts.mapInArrow(index, PARTS).groupBy("part").applyInArrow(meet, "key long, id long")


def parity_bits(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set, one row of longs whose bits tell if an odd number of its shingles fell on them."""
    n_bits = 64 * len(PARITIES)
    bit = ((shingles >> np.uint64(32)) % np.uint64(n_bits)).astype(np.int64)
    held = np.bincount(np.repeat(np.arange(len(sizes)), sizes) * n_bits + bit, minlength=len(sizes) * n_bits)
    return np.packbits((held & 1).astype(np.uint8)).view(np.int64).reshape(len(sizes), len(PARITIES))


def set_sizes(texts: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, mark, mark_2, parity_0, ...); the marks are equal for equal sets."""
    columns = ["doc_id", "n_shingles", "mark", "mark_2", *PARITIES]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, shingles, sizes in shingle_sets(batch["text"]):
                ends, marks = np.cumsum(sizes), []
                for values in (shingles, mix(shingles + np.uint64(7))):
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
                    marks.append(pa.array((sums[ends] - sums[ends - sizes]).view(np.int64)))
                parities = map(pa.array, np.ascontiguousarray(parity_bits(shingles, sizes).T))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(sizes)), pa.array(sizes), *marks, *parities], names=columns)

    return texts.mapInArrow(measure, ", ".join(f"{c} long" for c in columns))


def similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The (a, b) pairs whose whole sets are similar enough; ``texts`` has (id, text)."""

    def sets(column: pa.Array) -> Iterator[np.ndarray]:
        for _, shingles, sizes in shingle_sets(column):
            yield from np.split(shingles, np.cumsum(sizes)[:-1])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(sets(batch["text_a"]), sets(batch["text_b"]), strict=True):
                common = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * common >= LEAST_PERCENT * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def without_common(shared: DataFrame) -> DataFrame:
    """``shared`` (key, id, n) without the keys by which each document meets most others.

    Similar documents share more index keys of a band than this leaves out of
    either, and the order by frequency is the same for both, so they still
    share one. What goes is mostly a passage that many documents contain.
    """
    bands = [band_of(number) for number in range(40)]
    spare = [0 if b.deleting else min(b.exact - most_differences(b.high, b.high) - 1, EXTRA_KEYS) for b in bands]
    counted = shared.join(shared.groupBy("key").agg(F.count(F.lit(1)).alias("met")), "key")
    band = F.col("key").bitwiseAND(F.lit((1 << BAND_BITS) - 1)).cast("int")
    order = Window.partitionBy("id", "band").orderBy(F.desc("met"), "key")
    ranked = counted.withColumn("band", band).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") > F.get(F.array(*map(F.lit, spare)), F.col("band"))).select("key", "id", "n", "band")


def may_be_similar(parities: list[str], others: list[str]) -> Column:
    """Whether sets of ``n`` and ``m`` shingles differ in few enough parities."""
    differing = reduce(add, (F.bit_count(F.col(a).bitwiseXOR(F.col(b))) for a, b in zip(parities, others, strict=True)))
    return differing <= F.floor((F.col("n") + F.col("m")) * (100 - LEAST_PERCENT) / (100 + LEAST_PERCENT))


def linked_components(shared: DataFrame, texts: DataFrame, parities: DataFrame) -> DataFrame:
    """(id, component) of the documents in ``shared`` (key, id, n, band), linked by all similar pairs among them.

    ``parities`` has one row (id, parity_0, ...) for each document.
    """
    nodes = shared.select("id").distinct()
    links = lambda pairs: pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    fits = lambda n, m: F.least(n, m) * 100 >= F.greatest(n, m) * LEAST_PERCENT

    leaders = shared.groupBy("key").agg(F.min(F.struct("id", "n")).alias("leader"))
    first = shared.join(leaders, "key").where((F.col("id") != F.col("leader.id")) & fits(F.col("n"), F.col("leader.n")))
    first = first.groupBy(F.col("id").alias("a"), F.col("leader.id").alias("b")).count().where(F.col("count") >= FIRST_LOOK)
    first = stored(similar_pairs(first.select("a", "b"), texts), "similar-pairs")
    components = stored(connected_components(nodes, links(first)), "similar-components")

    placed = shared.join(components, "id")
    several = placed.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    placed = placed.join(several, "key", "left_semi").join(parities, "id")
    before = Window.partitionBy("id", "band").orderBy("key").rowsBetween(-EARLIER_KEYS, -1)
    placed = stored(placed.withColumn("earlier", F.collect_list("key").over(before)), "open-segments")
    of_b = [f"{p}_b" for p in PARITIES]
    other = placed.select(
        "key", F.col("id").alias("b"), F.col("n").alias("m"), F.col("component").alias("component_b"), F.col("earlier").alias("earlier_b"),
        *[F.col(p).alias(q) for p, q in zip(PARITIES, of_b, strict=True)],
    )
    in_band = F.col("band") == F.length(F.bin(F.greatest("n", "m"))) - 1
    apart = (F.col("component") < F.col("component_b")) & fits(F.col("n"), F.col("m")) & in_band & may_be_similar(PARITIES, of_b)
    # Documents that share many keys have mostly met at one of the keys before: the first one they share is enough.
    met = F.arrays_overlap("earlier", "earlier_b")
    rest = placed.join(other, "key").where(apart & ~met).select(F.col("id").alias("a"), "b").distinct()
    second = stored(similar_pairs(rest, texts), "similar-pairs")
    return connected_components(nodes, links(first.unionByName(second)))


def join_similar(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Documents link when they share at least 75% of their joint shingles. Those
    without a word, null texts among them, have none and link with nothing.
    ``component_id`` is the smallest id reachable through links. Ids must be
    unique; rows that repeat an id share its component.
    """
    texts = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sizes = stored(set_sizes(texts), "shingle-counts")
    same = ["n_shingles", "mark", "mark_2"]
    copies = stored(sizes.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id")), "distinct-sets")
    distinct = texts.join(copies.select(F.col("id").alias("doc_id")), "doc_id", "left_semi")
    n_shingles = copies.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    shared = stored(shared_segments(distinct, n_shingles), "shared-segments")
    shared = stored(shared.join(sizes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n")).distinct(), "id"), "sized-segments")
    compared = stored(texts.withColumnRenamed("doc_id", "id").join(shared.select("id").distinct(), "id", "left_semi"), "compared-texts")
    parities = sizes.select(F.col("doc_id").alias("id"), *PARITIES).dropDuplicates(["id"])
    components = linked_components(stored(without_common(shared), "telling-segments"), compared, parities)
    known = copies.join(components, "id", "left").select(*same, F.coalesce("component", "id").alias("component"))
    return sizes.join(known, same, "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The documents with one of each group of near copies, that with the smallest id; columns stay as they were."""
    kept = join_similar(documents).where("doc_id = component_id").select("doc_id").distinct()
    return documents.join(kept, "doc_id", "left_semi")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies among all stored documents."""
    return join_similar(read_table(spark, tables_dir, "documents"))
