"""A Katz backoff bigram language model, trained on a corpus and applied to it.

A word pair's probability is its count, discounted by Good-Turing, over the
count of its first word. What the discounts free goes to the pairs that were
never seen, in proportion to their second words' smoothed frequency; a
backoff weight for each first word makes the probabilities sum to one exactly.

Every word has its own pairs. The most frequent words, a limited number of
them, are known to every task. All other words are rare enough for one
partition to hold all that is known of a word: its count, its neighbours and
its backoff weight.

Counts are stored in tables partitioned by hashed key. Frequent pairs are
likewise few, and scored where a document is read. Only rare words and pairs
travel to the partition that knows them, so no partition grows hot.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.llm.stored import stored
from foliolake.llm.word_hashes import hash_words
from foliolake.workspace import read_table

ID_BITS = 19
#: Classes: any rare word, the end of a text, and the first of the frequent words.
RARE, END, FIRST_WORD = 0, 1, 2
#: Frequent words, at most.
MOST_FREQUENT = 1 << 17
#: Which neighbour of a rare word a class is.
LEFT, RIGHT = 0, 1
SMOOTHING = 0.1
#: Counts above this are reliable and not discounted.
LAST_DISCOUNTED = 5
TOKENS_PER_PART = 1 << 22
#: Distinct words or pairs that a task gathers before it passes their counts on.
KEYS_AT_ONCE = 1 << 20
#: Tokens that a task looks up at once. Each takes some 200 bytes meanwhile, in every task of an executor.
TOKENS_AT_ONCE = 1 << 18

#: A bijection on pair keys that spreads them evenly over the partitions.
_KEY_MASK = (1 << 2 * ID_BITS) - 1
_SPREAD = 0x2545F4914F6CDD1D & _KEY_MASK
_GATHER = pow(_SPREAD, -1, 1 << 2 * ID_BITS)

#: Rows that meet in a partition: what is known of keys, or the documents (n keys each) they occur in.
PARTS = "part int, kind string, docs array<long>, n array<long>, words array<long>, pairs array<int>, near array<long>, sums array<double>"
_TYPES = {
    "part": pa.int32(), "kind": pa.string(), "docs": pa.list_(pa.int64()), "n": pa.list_(pa.int64()),
    "words": pa.list_(pa.int64()), "pairs": pa.list_(pa.int32()), "near": pa.list_(pa.int64()), "sums": pa.list_(pa.float64()),
}


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], t) for c, t in _TYPES.items()], names=list(_TYPES))


def _split(parts: np.ndarray) -> Iterator[tuple[int, slice]]:
    """(part, slice) for runs of equal numbers."""
    edges = np.flatnonzero(np.diff(parts)) + 1
    for a, b in zip([0, *edges], [*edges, len(parts)], strict=True):
        if b > a:
            yield int(parts[a]), slice(a, b)


@dataclass(frozen=True)
class Lexicon:
    """The frequent words by hash, and the smoothed frequency of every word."""

    hashes: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_distinct: int
    part_bits: int

    def log_frequency(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + SMOOTHING) / (self.n_tokens + SMOOTHING * (self.n_distinct + 1)))

    def split_text(self, hashes: np.ndarray, lengths: np.ndarray) -> Tokens:
        at = np.minimum(np.searchsorted(self.hashes, hashes), max(len(self.hashes) - 1, 0))
        found = self.hashes[at] == hashes if len(self.hashes) else np.zeros(len(hashes), bool)
        places = np.arange(len(hashes)) + np.repeat(np.arange(len(lengths)), lengths)
        classes, words = np.full(len(hashes) + len(lengths), END, np.int64), np.zeros(len(hashes) + len(lengths), np.int64)
        classes[places], words[places] = np.where(found, at + FIRST_WORD, RARE), hashes.view(np.int64)
        before = np.concatenate([[END], classes[:-1]])
        rare, after_rare = classes == RARE, before == RARE
        at_rare, twins = np.flatnonzero(rare), np.flatnonzero(rare & after_rare)
        return Tokens(
            classes, np.flatnonzero(~rare & ~after_rare), spread(before << ID_BITS | classes),
            at_rare, words[at_rare], np.stack([before[at_rare], classes[at_rare + 1]], axis=1).astype(np.int32),
            twins, np.stack([words[twins - 1], words[twins]], axis=1),
        )


@dataclass(frozen=True)
class Tokens:
    """The tokens of some texts, an end after each text, and their pairs by how many of the two words are rare."""

    classes: np.ndarray
    #: Second tokens of pairs without a rare word; for every token, the spread key of its pair.
    frequent: np.ndarray
    keys: np.ndarray
    #: Rare words: positions, hashes, and the classes on their left and right.
    rare: np.ndarray
    words: np.ndarray
    sides: np.ndarray
    #: Second tokens of pairs of two rare words, and both hashes.
    twins: np.ndarray
    both: np.ndarray


def spread(keys: np.ndarray) -> np.ndarray:
    return (keys.astype(np.uint64) * np.uint64(_SPREAD) & np.uint64(_KEY_MASK)).astype(np.int64)


def gather(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, second) classes of spread keys."""
    pairs = (keys.astype(np.uint64) * np.uint64(_GATHER) & np.uint64(_KEY_MASK)).astype(np.int64)
    return pairs >> ID_BITS, pairs & ((1 << ID_BITS) - 1)


def _word_part(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - bits)).astype(np.int32)


def _find(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions in the sorted keys, whether the key is there)."""
    if not len(known):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return at, known[at] == asked


def _full_keys(part: int, pairs: np.ndarray, bits: int) -> np.ndarray:
    return (part << 2 * ID_BITS - bits) | (pairs.astype(np.int64) & 0xFFFFFFFF)


def _sum_by_key(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts), len(distinct)).astype(np.int64)


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _gathered(found: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts by key, added up over as many chunks as a task may hold."""
    keys, counts = [], []
    for k, n in found:
        keys.append(k)
        counts.append(n)
        if sum(map(len, keys)) >= KEYS_AT_ONCE:
            yield _sum_by_key(keys, counts)
            keys, counts = [], []
    if keys:
        yield _sum_by_key(keys, counts)


def _texts_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(documents, word hashes, words per text) of as many texts as a task may hold.

    Each lot sends a row to every partition, so small lots would drown the
    words of a large corpus, which has many partitions, in rows.
    """
    lot, held = [], 0
    for batch in batches:
        ids = batch["doc_id"].to_numpy()
        for first, hashes, lengths in hash_words(batch["text"]):
            lot.append((ids[first : first + len(lengths)], hashes, lengths))
            held += len(hashes) + len(lengths)
            if held >= TOKENS_AT_ONCE:
                yield tuple(map(np.concatenate, zip(*lot, strict=True)))
                lot, held = [], 0
    if lot:
        yield tuple(map(np.concatenate, zip(*lot, strict=True)))


def _of_kind(table: pa.Table, kind: str) -> pa.Table:
    return table.filter(pa.compute.equal(table["kind"], kind))


def _sum_words(table: pa.Table) -> pa.Table:
    """Total counts of one partition's words."""
    keys, counts = _sum_by_key([_column(table, "words")], [_column(table, "n")])
    return pa.Table.from_batches([_batch([{"part": table["part"][0].as_py(), "kind": "words", "words": keys, "n": counts}])])


def count_words(texts: DataFrame, part_bits: int) -> DataFrame:
    """Counts of all words, partitioned by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (np.unique(h, return_counts=True) for batch in batches for _, h, _ in hash_words(batch["text"]))
        for keys, counts in _gathered(chunks):
            yield _batch([
                {"part": p, "kind": "words", "words": keys[s].view(np.int64), "n": counts[s]}
                for p, s in _split(_word_part(keys, part_bits))
            ])

    return texts.select("text").mapInArrow(count, PARTS).groupBy("part").applyInArrow(_sum_words, PARTS)


def count_pairs(texts: DataFrame, lexicon) -> DataFrame:
    """Counts of all pairs, each in the partition that scores it. ``lexicon`` is a broadcast ``Lexicon``.

    Rows of kind "pairs" count pairs of frequent words. A row of kind "near"
    has a partition's rare words and their neighbours among the frequent ones:
    ``n`` counts first the words, then the neighbours. Rows of kind "twins"
    have pairs of rare words where the first word is known: ``n`` holds, in
    turn, a pair's count and that of its second word.
    """

    def rows(found: list[Tokens], bits: int) -> Iterator[dict]:
        keys, counts = np.unique(np.concatenate([t.keys[t.frequent] for t in found]), return_counts=True)
        for p, s in _split(keys >> 2 * ID_BITS - bits):
            yield {"part": p, "kind": "pairs", "pairs": keys[s].astype(np.uint32).view(np.int32), "n": counts[s]}
        words, sides, both = (np.concatenate([getattr(t, c) for t in found]) for c in ("words", "sides", "both"))
        part = _word_part(words, bits)
        order = np.argsort(part, kind="stable")
        for p, s in _split(part[order]):
            yield {"part": p, "kind": "near", "words": words[order[s]], "pairs": sides[order[s]].ravel()}
        part = _word_part(both[:, 1].copy(), bits)
        order = np.argsort(part, kind="stable")
        for p, s in _split(part[order]):
            yield {"part": p, "kind": "twins", "words": both[order[s]].ravel()}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found = lexicon.value, []
        for batch in batches:
            for _, hashes, lengths in hash_words(batch["text"]):
                found.append(known.split_text(hashes, lengths))
                if sum(len(t.classes) for t in found) >= KEYS_AT_ONCE:
                    yield _batch(list(rows(found, known.part_bits)))
                    found = []
        if found:
            yield _batch(list(rows(found, known.part_bits)))

    def sum_part(table: pa.Table) -> pa.Table:
        part, bits, out = table["part"][0].as_py(), lexicon.value.part_bits, []
        pairs, near, twins = (_of_kind(table, kind) for kind in ("pairs", "near", "twins"))
        if pairs.num_rows:
            keys, counts = _sum_by_key([_column(pairs, "pairs")], [_column(pairs, "n")])
            out.append({"part": part, "kind": "pairs", "pairs": keys, "n": counts})
        if near.num_rows:
            words, at, n_words = np.unique(_column(near, "words"), return_inverse=True, return_counts=True)
            sides = _column(near, "pairs").reshape(-1, 2)
            keys, n = np.unique(np.concatenate([near_keys(at, sides[:, i], i)[sides[:, i] != RARE] for i in (LEFT, RIGHT)]), return_counts=True)
            out.append({"part": part, "kind": "near", "words": words, "near": keys, "n": np.concatenate([n_words, n])})
        if twins.num_rows:
            both = _column(twins, "words").reshape(-1, 2)
            both = both[np.lexsort([both[:, 1], both[:, 0]])]
            starts = np.flatnonzero(np.concatenate([[True], (both[1:] != both[:-1]).any(axis=1)]))
            n, both = np.diff(starts, append=len(both)), both[starts]
            n = np.stack([n, n_words[np.searchsorted(words, both[:, 1])]], axis=1)
            first = _word_part(both[:, 0].copy(), bits)
            order = np.argsort(first, kind="stable")
            out += [{"part": p, "kind": "twins", "words": both[order[s]].ravel(), "n": n[order[s]].ravel()} for p, s in _split(first[order])]
        return pa.Table.from_batches([_batch(out)])

    return texts.select("text").mapInArrow(count, PARTS).groupBy("part").applyInArrow(sum_part, PARTS)


def near_keys(word: np.ndarray, neighbour: np.ndarray, side: int) -> np.ndarray:
    """Keys of a rare word's position in its partition with a class beside it."""
    return word.astype(np.int64) << ID_BITS + 1 | neighbour.astype(np.int64) << 1 | side


def split_near(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, neighbour, whether the neighbour is on the right)."""
    return keys >> ID_BITS + 1, keys >> 1 & ((1 << ID_BITS) - 1), (keys & 1) == RIGHT


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Katz's share of each count from 0 to ``LAST_DISCOUNTED`` that is kept; half a count is taken where Good-Turing has no estimate."""
    r = np.arange(1, LAST_DISCOUNTED + 1)
    n = count_of_counts.astype(float)
    with np.errstate(all="ignore"):
        tail = (LAST_DISCOUNTED + 1) * n[LAST_DISCOUNTED + 1] / n[1]
        kept = ((r + 1) * n[r + 1] / (r * n[r]) - tail) / (1 - tail)
    usable = np.isfinite(kept) & (kept > 0) & (kept < 1)
    return np.concatenate([[0], np.where(usable, kept, (r - 0.5) / r)])


def discounted(kept: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.where(counts > LAST_DISCOUNTED, 1, kept[np.minimum(counts, LAST_DISCOUNTED)]) * counts


def fit_backoff(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(what discounted counts are divided by, log10 of the backoff weight) for each first word.

    ``sums`` are over the words seen after it: discounted counts, freed counts, frequencies.
    """
    left, freed, seen = sums
    unseen = 1 - seen
    # Half a count at least goes to unseen pairs, unless every word was seen.
    freed = np.where(unseen > 1e-9, np.maximum(freed, 0.5), 0)
    totals = np.where(left + freed > 0, left + freed, 1)
    return totals, np.log10(np.where(freed > 0, freed / totals, 1) / np.where(freed > 0, unseen, 1))


@dataclass(frozen=True)
class KatzModel:
    """A trained model: stored pair counts, and what every task needs of them in arrays of limited size."""

    pairs: DataFrame
    lexicon: Lexicon
    kept: np.ndarray
    #: By first class: what its discounted counts are divided by, and the log10 of its backoff weight.
    totals: np.ndarray
    log_backoff: np.ndarray
    #: Frequent pairs: spread keys, sorted, and their counts.
    top_keys: np.ndarray
    top_counts: np.ndarray

    def gain(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """log10 of the probability of pairs of frequent words over what backing off would give them."""
        first, second = gather(keys)
        log_second = self.lexicon.log_frequency(self.lexicon.counts[second])
        return np.log10(discounted(self.kept, counts) / self.totals[first]) - self.log_backoff[first] - log_second


class RareWords:
    """What one partition knows of its rare words, from its rows of kinds "near" and "twins"."""

    def __init__(self, model: KatzModel, near: pa.Table, twins: pa.Table):
        lexicon = model.lexicon
        self.words, self.near = _column(near, "words"), _column(near, "near")
        self.counts, n = np.split(_column(near, "n"), [len(self.words)])
        word, neighbour, right = split_near(self.near)
        both, n_both = (_column(twins, c).reshape(-1, 2) for c in ("words", "n"))
        first = np.searchsorted(self.words, both[:, 0])

        log_neighbour, log_second = lexicon.log_frequency(lexicon.counts[neighbour]), lexicon.log_frequency(n_both[:, 1])
        share, share_both = discounted(model.kept, n), discounted(model.kept, n_both[:, 0])
        sums = [
            np.bincount(word[right], a[right], len(self.words)) + np.bincount(first, b, len(self.words))
            for a, b in ((share, share_both), (n - share, n_both[:, 0] - share_both), (10**log_neighbour, 10**log_second))
        ]
        totals, self.log_backoff = fit_backoff(np.array(sums))
        after = np.log10(share / totals[word]) - self.log_backoff[word] - log_neighbour
        before = np.log10(share / model.totals[neighbour]) - model.log_backoff[neighbour] - lexicon.log_frequency(self.counts[word])
        self.near_gain = np.where(right, after, before)

        self.seconds, second = np.unique(both[:, 1], return_inverse=True)
        twin_keys = first * len(self.seconds) + second
        order = np.argsort(twin_keys)
        self.twins = twin_keys[order]
        self.twin_gain = (np.log10(share_both / totals[first]) - self.log_backoff[first] - log_second)[order]

    def look_up(self, words: np.ndarray, sides: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(whether the word is known, its count, log10 of its backoff weight and of its gains beside frequent words)."""
        at, known = _find(self.words, words)
        count, gain = np.zeros(len(words), np.int64), np.zeros(len(words))
        count[known], gain[known] = self.counts[at[known]], self.log_backoff[at[known]]
        for side in (LEFT, RIGHT):
            pair, found = _find(self.near, near_keys(at, sides[:, side], side))
            found &= known
            gain[found] += self.near_gain[pair[found]]
        return known, count, gain

    def look_up_twins(self, both: np.ndarray) -> np.ndarray:
        (first, known), (second, seen) = _find(self.words, both[:, 0]), _find(self.seconds, both[:, 1])
        pair, found = _find(self.twins, first * len(self.seconds) + second)
        found &= known & seen
        gain = np.zeros(len(both))
        gain[found] = self.twin_gain[pair[found]]
        return gain


def train_model(documents: DataFrame, text: str = "text", most_frequent: int = MOST_FREQUENT) -> KatzModel:
    """Count all words and pairs of the texts and fit discounts and backoff weights. Null texts are empty ones.

    ``most_frequent`` words at most are known to every task; scores do not depend on it.
    """
    session = documents.sparkSession
    texts = documents.select(F.col(text).alias("text"))
    n_texts, n_chars = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    part_bits = min(30, max(2 * ID_BITS - 32, math.ceil(math.log2(max(1, n_chars / 5 / TOKENS_PER_PART)))))

    words = stored(count_words(texts, part_bits), "lm-words")
    flat = words.select(F.explode(F.arrays_zip("words", "n")).alias("w")).select("w.words", "w.n")
    n_words, n_distinct = flat.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    n_tokens = n_words + n_texts
    by_count = flat.groupBy("n").count().toPandas().sort_values("n", ascending=False)
    least = by_count["n"][by_count["count"].cumsum() <= most_frequent].min()
    frequent = flat.where(F.col("n") >= (int(least) if least > 0 else n_tokens + 1)).toPandas()
    hashes = frequent["words"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    counts = np.concatenate([[0, n_texts], frequent["n"].to_numpy(np.int64)[order]])
    lexicon = Lexicon(hashes[order], counts, n_tokens, n_distinct + (n_texts > 0), part_bits)

    shared = session.sparkContext.broadcast(lexicon)
    pairs = stored(count_pairs(texts, shared), "lm-pairs")

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(first class, count, frequency of the second word) of all pairs."""
        known = shared.value
        frequency = lambda n: 10 ** known.log_frequency(n)
        for batch in batches:
            for part, kind, words, keys, near, n in zip(*(batch[c] for c in ("part", "kind", "words", "pairs", "near", "n")), strict=True):
                n = n.values.to_numpy()
                if kind.as_py() == "pairs":
                    first, second = gather(_full_keys(part.as_py(), keys.values.to_numpy(), known.part_bits))
                    yield first, n, frequency(known.counts[second])
                elif kind.as_py() == "twins":
                    yield np.full(len(n) // 2, RARE), n[::2], frequency(n[1::2])
                else:
                    n_words, n = np.split(n, [len(words)])
                    word, neighbour, right = split_near(near.values.to_numpy())
                    yield np.where(right, RARE, neighbour), n, frequency(n_words[word])

    def few(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(LAST_DISCOUNTED + 3, np.int64)
        for _, n, _ in pair_counts(batches):
            total += np.bincount(np.minimum(n, LAST_DISCOUNTED + 2), minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["n", "pairs"])

    count_of_counts = np.zeros(LAST_DISCOUNTED + 3)
    for row in pairs.mapInArrow(few, "n long, pairs long").groupBy("n").agg(F.sum("pairs").alias("pairs")).collect():
        count_of_counts[row["n"]] = row["pairs"]
    kept = discounts(count_of_counts)

    def by_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each frequent first word: discounted count, freed count and the frequency of the words seen after it."""
        sums = np.zeros((3, len(counts)))
        for first, n, frequency in pair_counts(batches):
            if not (first != RARE).any():  # most rows of a large corpus: pairs of rare words
                continue
            share = discounted(kept, n)
            for i, weight in enumerate((share, n - share, frequency)):
                sums[i] += np.bincount(first, weight, len(counts))
        sums[:, RARE] = 0  # rare words are fitted in their partitions
        seen = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, sums[:, seen])], names=["first", "kept", "freed", "seen"])

    rows = pairs.mapInArrow(by_first, "first long, kept double, freed double, seen double")
    rows = rows.groupBy("first").agg(F.sum("kept"), F.sum("freed"), F.sum("seen")).toPandas().to_numpy()
    sums = np.zeros((3, len(counts)))
    sums[:, rows[:, 0].astype(np.int64)] = rows[:, 1:].T
    totals, log_backoff = fit_backoff(sums)

    top = pairs.where("kind = 'pairs'").select("part", F.explode(F.arrays_zip("pairs", "n")).alias("p"))
    top = top.where(F.col("p.n") * (1 << ID_BITS) > n_tokens).select("part", "p.pairs", "p.n").toPandas()
    keys = (top["part"].to_numpy(np.int64) << 2 * ID_BITS - part_bits) | (top["pairs"].to_numpy(np.int64) & 0xFFFFFFFF)
    order = np.argsort(keys)
    return KatzModel(pairs, lexicon, kept, totals, log_backoff, keys[order], top["n"].to_numpy(np.int64)[order])


SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score_texts(documents: DataFrame, model: KatzModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for every document.

    Every text ends with an end token, so a null or empty text has one token.
    ``n_known`` counts tokens that occur in the training texts. ``base_score``
    is the log10 probability by smoothed word frequency alone, ``score`` that
    of the model. Rows with the same key are added up; keep keys unique.
    """
    session = documents.sparkSession
    tables = session.sparkContext.broadcast(replace(model, pairs=None))

    def per_text(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(lengths) - lengths)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of what is known here, and the rare words and pairs by partition."""
        model = tables.value
        lexicon, bits = model.lexicon, model.lexicon.part_bits
        own = lexicon.log_frequency(lexicon.counts)
        with_backoff = own + model.log_backoff
        own[RARE] = with_backoff[RARE] = 0
        top_gain = model.gain(model.top_keys, model.top_counts)
        for docs, hashes, lengths in _texts_at_once(batches):
            with_end = lengths + 1
            tokens = lexicon.split_text(hashes, lengths)
            # Every token is the first of one pair, so its backoff weight counts once.
            gain = with_backoff[tokens.classes]
            keys = tokens.keys[tokens.frequent]
            at, top = _find(model.top_keys, keys)
            gain[tokens.frequent[top]] += top_gain[at[top]]
            known = (tokens.classes != RARE) & (lexicon.counts[tokens.classes] > 0)
            sums = [with_end, per_text(known.astype(np.int64), with_end), per_text(own[tokens.classes], with_end), per_text(gain, with_end)]
            rows = [{"part": int(docs[0]) % (1 << bits), "kind": "sums", "docs": docs, "sums": np.concatenate(sums)}]
            owner = np.repeat(np.arange(len(docs)), with_end)
            keys = keys[~top]
            for kind, part, of, columns in (
                ("ask_pairs", keys >> 2 * ID_BITS - bits, tokens.frequent[~top], {"pairs": keys.astype(np.uint32).view(np.int32)}),
                ("ask_near", _word_part(tokens.words, bits), tokens.rare, {"words": tokens.words, "pairs": tokens.sides}),
                ("ask_twins", _word_part(tokens.both[:, 0].copy(), bits), tokens.twins, {"words": tokens.both}),
            ):
                order = np.argsort(part.astype(np.uint16) if bits <= 16 else part, kind="stable")
                part, of, columns = part[order], owner[of[order]], {c: v[order] for c, v in columns.items()}
                for p, s in _split(part):
                    runs = np.flatnonzero(np.diff(of[s], prepend=-1))
                    n = np.diff(runs, append=s.stop - s.start)
                    rows.append({"part": p, "kind": kind, "docs": docs[of[s][runs]], "n": n} | {c: v[s].ravel() for c, v in columns.items()})
            yield _batch(rows)

    def score_part(table: pa.Table) -> pa.Table:
        """Partial sums by document: what came as sums, and the partition's counts looked up for rare words and pairs."""
        model = tables.value
        lexicon, part = model.lexicon, table["part"][0].as_py()
        docs, values = [], []
        for row in _of_kind(table, "sums").select(["docs", "sums"]).to_batches():
            for d, s in zip(row["docs"], row["sums"], strict=True):
                docs.append(d.values.to_numpy())
                values.append(s.values.to_numpy().reshape(4, -1))

        def add(asked: pa.Table, gain: np.ndarray, known: np.ndarray | None = None, own: np.ndarray | None = None) -> None:
            distinct, of = np.unique(np.repeat(_column(asked, "docs"), _column(asked, "n")), return_inverse=True)
            docs.append(distinct)
            values.append(np.stack([np.zeros(len(distinct)) if v is None else np.bincount(of, v, len(distinct)) for v in (None, known, own, gain)]))

        asked = _of_kind(table, "ask_pairs")
        if asked.num_rows:
            pairs, keys = _of_kind(table, "pairs"), _column(asked, "pairs")
            at, found = _find(_column(pairs, "pairs"), keys)
            gain = np.zeros(len(keys))
            gain[found] = model.gain(_full_keys(part, keys[found], lexicon.part_bits), _column(pairs, "n")[at[found]])
            add(asked, gain)
        near, twins = _of_kind(table, "ask_near"), _of_kind(table, "ask_twins")
        if near.num_rows:
            rare = RareWords(model, _of_kind(table, "near"), _of_kind(table, "twins"))
            known, count, gain = rare.look_up(_column(near, "words"), _column(near, "pairs").reshape(-1, 2))
            own = lexicon.log_frequency(count)
            add(near, own + gain, known, own)
            if twins.num_rows:
                add(twins, rare.look_up_twins(_column(twins, "words").reshape(-1, 2)))
        distinct, of = np.unique(np.concatenate([np.zeros(0, np.int64), *docs]), return_inverse=True)
        sums = [np.bincount(of, v, len(distinct)).astype(np.float64) for v in np.concatenate([np.zeros((4, 0)), *values], axis=1)]
        columns = [distinct, sums[0].astype(np.int64), sums[1].astype(np.int64), sums[2], sums[3]]
        return pa.table(dict(zip(SCORES.replace(",", "").split()[::2], columns, strict=True)))

    rows = documents.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text")).mapInArrow(look_up, PARTS)
    parts = rows.unionByName(model.pairs).groupBy("part").applyInArrow(score_part, SCORES)
    return parts.groupBy("doc_id").agg(*[F.sum(c).alias(c) for c in SCORES.replace(",", "").split()[2::2]])


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document by a model of the nine tenths that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.lexicon.n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
