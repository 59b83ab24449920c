"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over all words that
the examples contain. Words that occur in toxic examples far more often than
in others weigh more, so that an insult in a long text still decides.

The examples form an inverted index. Short posting lists are read whole. Those
of common words are cut into blocks of examples, with the largest weight of
each word in each block. These maxima bound every cosine in a block, so only
blocks that may hold one of a text's nearest examples are read; the neighbours
found are exact.

The nearest examples vote, each with a weight that falls with its distance. A
logistic curve, fitted to the votes that the examples get from one another,
turns the votes into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.llm.stored import stored
from foliolake.llm.word_hashes import PUNCTUATION, hash_words
from foliolake.workspace import read_table

#: Labelled texts that the classifier learns from, chosen by hashed id where there are more.
MOST_EXAMPLES = 20_000
#: A chi-square against the label that words also reach by chance, and examples added to each word's count for it.
CHANCE, ADDED = 10.0, 3
#: Words in more than this share of the examples are common: their posting lists are read by blocks, as matrices.
COMMON = 0.05
NEIGHBOURS = 15
TEXTS_AT_ONCE = 64
ENTRIES_AT_ONCE = 1 << 19
#: Examples that share one maximum per word, and blocks read for each text before the others are judged by theirs.
BLOCK, FIRST_BLOCKS = 64, 8
#: More than cosines and bounds lose to rounding.
ROUNDING = 2e-5


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _least_kept(cosines: np.ndarray) -> np.ndarray:
    """In each row, the smallest of the ``NEIGHBOURS`` largest values."""
    if cosines.shape[1] <= NEIGHBOURS:
        return np.zeros(len(cosines))
    return np.partition(cosines, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]


def _heaviest(weights: np.ndarray, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The word of the largest weight in each example, -1 in examples without words."""
    heaviest, filled = np.full(len(lengths), -1), np.flatnonzero(lengths)
    if len(filled):
        most = np.maximum.reduceat(weights, (np.cumsum(lengths) - lengths)[filled])
        top = np.flatnonzero(weights == np.repeat(most, lengths[filled]))
        heaviest[np.repeat(filled, lengths[filled])[top]] = words[top]
    return heaviest


@dataclass(frozen=True)
class ExampleIndex:
    """Unit vectors of the examples as posting lists: for each word, the examples that contain it and its weight there.

    Examples with the same heaviest words stand together, so that few blocks have high maxima for a text.
    """

    ids: np.ndarray
    toxic: np.ndarray
    words: np.ndarray
    factors: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, toxic: np.ndarray, lengths: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> ExampleIndex:
        """``lengths`` tells how many different words, with counts, each example has."""
        owner, words = np.repeat(np.arange(len(ids), dtype=np.int32), lengths), np.unique(hashes)
        share = toxic.mean() if len(ids) else 0
        # In pieces, since there are millions of entries.
        pieces = [slice(i, i + ENTRIES_AT_ONCE) for i in range(0, len(hashes), ENTRIES_AT_ONCE)]
        at, weights = np.empty(len(hashes), np.int32), np.empty(len(hashes), np.float32)
        n, n_toxic, squares = np.zeros(len(words), np.int64), np.zeros(len(words)), np.zeros(len(ids))
        for p in pieces:
            at[p] = np.searchsorted(words, hashes[p])
            n += np.bincount(at[p], minlength=len(words))
            n_toxic += np.bincount(at[p], toxic[owner[p]], len(words))
        chi_square = np.maximum(n_toxic - n * share, 0) ** 2 / ((n + ADDED) * max(share * (1 - share), 1e-9))
        factors = (np.log((1 + len(ids)) / (1 + n)) + 1) * (1 + np.sqrt(np.maximum(chi_square - CHANCE, 0)))
        for p in pieces:
            weight = (1 + np.log(counts[p])) * factors[at[p]]
            squares += np.bincount(owner[p], weight**2, len(ids))
            weights[p] = weight
        for p in pieces:
            weights[p] /= np.sqrt(squares)[owner[p]]
        heaviest = [_heaviest(np.where(n[at] > least * len(ids), weights, 0), at, lengths) for least in (0, COMMON)]
        order = np.lexsort([ids, *heaviest])
        place = np.empty(len(ids), np.int32)
        place[order] = np.arange(len(ids), dtype=np.int32)
        owner = place[owner]
        by_word = np.lexsort([owner, at])
        return cls(ids[order], toxic[order], words, factors, np.concatenate([[0], np.cumsum(n)]), owner[by_word], weights[by_word])

    @cached_property
    def by_id(self) -> np.ndarray:
        """Positions of the examples by rising id."""
        return np.argsort(self.ids)

    @cached_property
    def common(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(each word's row or -1, weights of common words by block, word and example, their maxima by word and block)."""
        n = np.diff(self.starts)
        words = np.flatnonzero(n > COMMON * len(self.ids))
        rows = np.full(len(self.words), -1)
        rows[words] = np.arange(len(words))
        weights = np.zeros((-(-len(self.ids) // BLOCK), len(words), BLOCK), np.float32)
        at = _ranges(self.starts[words], n[words])
        block, place = np.divmod(self.examples[at], BLOCK)
        weights[block, np.repeat(np.arange(len(words)), n[words]), place] = self.weights[at]
        return rows, weights, weights.max(axis=2).T.copy()

    def nearest(self, hashes: np.ndarray, lengths: np.ndarray, but: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(positions, cosines) of the nearest examples for each text, given all its words.

        Cosines have five decimals; ties go to the smaller id. ``but`` has each text's own id: a text that is an
        example itself is never its own neighbour.
        """
        ends = np.cumsum(lengths)
        for first in range(0, len(lengths), TEXTS_AT_ONCE):
            some = slice(first, first + TEXTS_AT_ONCE)
            asked = hashes[ends[first] - lengths[first] : ends[some][-1]]
            own = self.by_id[np.minimum(np.searchsorted(self.ids, but[some], sorter=self.by_id), len(self.ids) - 1)]
            for row, least in zip(*self._cosines(asked, lengths[some], np.where(self.ids[own] == but[some], own, -1)), strict=True):
                at = np.flatnonzero((row >= least - ROUNDING) & (row > 0))
                near = row[at].astype(np.float64).round(5)
                best = np.lexsort([self.ids[at], -near])[:NEIGHBOURS]
                yield at[best], near[best]

    def _cosines(self, hashes: np.ndarray, lengths: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(cosines by text and example, what the nearest examples of each text have at least).

        Cosines are too small in blocks whose maxima show that they hold none of the nearest.
        """
        rows, blocks, maxima = self.common
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        found = self.words[at] == hashes
        keys, n = np.unique(np.repeat(np.arange(len(lengths)), lengths)[found] * len(self.words) + at[found], return_counts=True)
        text, word = np.divmod(keys, len(self.words))
        weights = (1 + np.log(n)) * self.factors[word]
        weights /= np.sqrt(np.bincount(text, weights**2, len(lengths)))[text]
        common = rows[word] >= 0
        asked = np.zeros((len(lengths), len(maxima)), np.float32)
        asked[text[common], rows[word[common]]] = weights[common]

        text, word, weights = text[~common], word[~common], weights[~common]
        shape = len(lengths), len(blocks), BLOCK
        n, edges = self.starts[word + 1] - self.starts[word], np.searchsorted(text, np.arange(len(lengths) + 1))
        cosines = np.empty(shape, np.float32)
        for i, row in enumerate(cosines):  # a text at a time, whose entries fit a processor's cache
            own_words = slice(edges[i], edges[i + 1])
            at = _ranges(self.starts[word[own_words]], n[own_words])
            row[:] = np.bincount(self.examples[at], self.weights[at] * np.repeat(weights[own_words], n[own_words]), row.size).reshape(row.shape)
        flat, examples = cosines.reshape(len(lengths), -1), np.flatnonzero(own >= 0)
        flat[examples, own[examples]] = 0
        bounds = cosines.max(axis=2) + asked @ maxima

        def read(chosen: np.ndarray) -> None:
            for block in np.flatnonzero(chosen.any(axis=0)):
                texts = np.flatnonzero(chosen[:, block])
                cosines[texts, block] += asked[texts] @ blocks[block]
            flat[examples, own[examples]] = 0

        first, highest = np.zeros(shape[:2], bool), np.argpartition(-bounds, min(FIRST_BLOCKS, shape[1]) - 1, axis=1)[:, :FIRST_BLOCKS]
        np.put_along_axis(first, highest, True, axis=1)
        read(first)
        least = _least_kept(np.take_along_axis(cosines, highest[:, :, None], axis=1).reshape(len(lengths), -1))
        read(~first & (bounds >= least[:, None] - ROUNDING))
        return flat, least


def distance_vote(cosines: np.ndarray, toxic: np.ndarray, prior: float) -> float:
    """Share of toxic neighbours weighted by nearness, with one vote for the share among all examples."""
    weight = cosines / (1.1 - np.minimum(cosines, 1))
    return float((weight @ toxic + prior) / (weight.sum() + 1))


def fit_logistic(votes: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from votes to labels, slightly drawn to a flat one."""
    x, w = np.stack([votes - 0.5, np.ones(len(votes))], axis=1), np.array([4.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - toxic) + 0.01 * w
        w = w - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), gradient).clip(-5, 5)
    return max(float(w[0]), 1e-6), float(w[1])


def index_examples(examples: DataFrame) -> ExampleIndex:
    """Index labelled texts (doc_id, text, toxic), of which there are few enough for one process."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, hashes, lengths in hash_words(batch["text"], PUNCTUATION):
                words, at = np.unique(hashes, return_inverse=True)
                keys, n = np.unique(np.repeat(np.arange(len(lengths)), lengths) * len(words) + at, return_counts=True)
                offsets = pa.array(np.searchsorted(keys, np.arange(len(lengths) + 1) * len(words)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in (words[keys % max(len(words), 1)].view(np.int64), n.astype(np.int32))]
                known = [batch[c].slice(first, len(lengths)) for c in ("doc_id", "toxic")]
                yield pa.RecordBatch.from_arrays([*known, *lists], names=["doc_id", "toxic", "words", "counts"])

    rows = examples.select("doc_id", "text", "toxic").mapInArrow(count, "doc_id long, toxic long, words array<long>, counts array<int>").toArrow()
    flat = lambda c, kind: np.concatenate([np.zeros(0, kind), *(chunk.flatten().to_numpy() for chunk in rows[c].chunks)])
    ids, toxic = rows["doc_id"].to_numpy().copy(), rows["toxic"].to_numpy().astype(float)
    lengths = pa.compute.list_value_length(rows["words"]).to_numpy().copy()
    hashes, counts = flat("words", np.int64).view(np.uint64), flat("counts", np.int32)
    del rows
    pa.default_memory_pool().release_unused()
    return ExampleIndex.build(ids, toxic, lengths, hashes, counts)


def score_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", evidence: int = 3, most_examples: int = MOST_EXAMPLES) -> DataFrame:
    """(doc_id, score, predicted, nearest) for every document.

    ``labels`` (doc_id and a 0/1 column) are the only labels used; null ones
    are ignored, and of more than ``most_examples`` that many are chosen by hashed id.
    A text's own label never counts for its score. ``nearest`` lists examples that decided, with cosine and label.
    Texts that share no word with any example, empty and null ones among them,
    have no neighbours: the share of toxic examples is their only vote.
    Without examples of both kinds every score is 0. Document ids must be unique.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text"))
    chosen = labels.where(F.col(label).isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max(label).cast("long").alias("toxic"))
    chosen = stored(chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples), "toxicity-examples")
    examples = stored(texts.join(F.broadcast(chosen), "doc_id"), "toxicity-texts")  # most_examples rows of two numbers
    index = index_examples(examples)
    kind = "array<struct<doc_id: long, cosine: double, label: int>>"
    if not 0 < index.toxic.sum() < len(index.ids) or not len(index.words):
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"), F.array().cast(kind).alias("nearest"))
    prior = float(index.toxic.mean())
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for first, hashes, lengths in hash_words(batch["text"], PUNCTUATION):
                ids = batch["doc_id"].slice(first, len(lengths))
                found, nearest = [], []
                for at, cosines in index.nearest(hashes, lengths, ids.to_numpy()):
                    found.append(distance_vote(cosines, index.toxic[at], prior))
                    best = zip(index.ids[at[:evidence]], cosines, index.toxic[at[:evidence]])
                    nearest.append([{"doc_id": int(i), "cosine": float(c), "label": int(t)} for i, c, t in best])
                to = pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("label", pa.int32())]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found, pa.float64()), pa.array(nearest, to)], names=["doc_id", "vote", "nearest"])

    schema = f"doc_id long, vote double, nearest {kind}"
    own = examples.select("doc_id", "text").mapInArrow(votes, schema).select("doc_id", "vote").toArrow().sort_by("doc_id")
    slope, offset = fit_logistic(own["vote"].to_numpy(), index.toxic[index.by_id])
    scored = texts.mapInArrow(votes, schema)
    scored = scored.withColumn("score", 1 / (1 + F.exp(-(slope * (F.col("vote") - 0.5) + offset))))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "nearest")


def is_held_out(doc_id: Column) -> Column:
    """One document in five, chosen by its id, whose label is never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every stored document, learning from the labels that are not held out."""
    labels = read_table(spark, tables_dir, "labels")
    scores = score_toxicity(read_table(spark, tables_dir, "documents"), labels.where(~is_held_out(F.col("doc_id"))))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "nearest")
