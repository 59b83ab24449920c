"""How document filters interact: what each removes first, alone or in vain, for every order of applying them.

Each document gets a mask with one bit per filter that it fails. Counts of
equal masks add up, and they are all that the figures of any order need.

The last filter removes texts that a smaller id already has. A counting Bloom
filter goes over all texts first: a text for which one of the counters stands
at one is unique for certain. Only the others are grouped by their full text.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import permutations
from operator import add, and_

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.llm.columns import let, words_of
from foliolake.llm.stored import stored
from foliolake.workspace import read_table

#: Counters of the Bloom filter for each text, how many of them a text raises, and how many share a block.
COUNTERS, RAISED, BLOCK = 8, 3, 64
#: Blocks (two longs each) that are sent to all executors. Where there are more, Spark deals the texts out by block.
MOST_SENT = 1 << 20


def _places() -> list[Column]:
    """Places of a text's counters within its block, from the column ``hash``."""
    spread = F.xxhash64("hash")
    return [F.shiftrightunsigned(spread, 6 * i).bitwiseAND(F.lit(BLOCK - 1)).cast("int") for i in range(RAISED)]


def repeated_counters(hashes: DataFrame, n_blocks: int) -> DataFrame:
    """(block, bits): the counters of each block that stand at two or more once all texts (column ``hash``) are in."""
    raised = hashes.select(F.pmod("hash", F.lit(n_blocks)).alias("block"), F.explode(F.array(*_places())).alias("place"))
    several = raised.groupBy("block", "place").count().where("count > 1")
    return several.groupBy("block").agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("bits"))


def first_of_each_text(texts: DataFrame, counters: DataFrame, n_blocks: int) -> DataFrame:
    """(doc_id, hash) of the smallest id with each text that may occur twice; ``texts`` has (doc_id, text, hash)."""
    possible = texts.join(counters, F.pmod("hash", F.lit(n_blocks)) == F.col("block")).where(_may_repeat())
    return possible.groupBy("text").agg(F.min("doc_id").alias("doc_id")).select("doc_id", F.xxhash64("text").alias("hash"))


def _may_repeat() -> Column:
    return reduce(and_, (F.getbit("bits", place) == 1 for place in _places()))


def failed_filters(documents: DataFrame, failures: list[Column], keep: list[str | Column]) -> DataFrame:
    """(doc_id, mask) and the ``keep`` columns of every document (doc_id, text and what the conditions read).

    Bit i of the mask says that condition i of ``failures`` holds; the next
    bit says that a smaller id has the same text.
    """
    bits = [F.when(failure, F.lit(1 << i)).otherwise(0) for i, failure in enumerate(failures)]
    text_hash = F.xxhash64("text").alias("hash")
    light = stored(documents.select("doc_id", reduce(add, bits).alias("mask"), text_hash, *keep), "filter-masks")
    n_blocks = max(1, math.ceil(light.count() * COUNTERS / BLOCK))
    counters = stored(repeated_counters(light, n_blocks), "repeated-counters")
    if n_blocks <= MOST_SENT:
        counters = F.broadcast(counters)
    firsts = first_of_each_text(documents.select("doc_id", "text", text_hash), counters, n_blocks)
    firsts = stored(firsts, "first-texts").withColumn("first", F.lit(True))
    checked = light.join(counters, F.pmod("hash", F.lit(n_blocks)) == F.col("block"), "left").join(firsts, ["doc_id", "hash"], "left")
    repeats = F.coalesce(_may_repeat(), F.lit(False)) & F.col("first").isNull()
    mask = F.col("mask") + F.when(repeats, F.lit(1 << len(failures))).otherwise(0)
    return checked.select(*[mask.alias(c) if c == "mask" else c for c in light.columns if c != "hash"])


def order_figures(masks: np.ndarray, counts: np.ndarray, losses: dict[str, np.ndarray], names: str) -> pd.DataFrame:
    """One row for each order of the filters and step in it, from the counts of each mask."""
    rows, shapley = [], dict.fromkeys(range(len(names)), 0)
    for order in permutations(range(len(names))):
        before = 0
        for step, at in enumerate(order, 1):
            fails, gone = masks & 1 << at > 0, masks & before > 0
            now = fails & ~gone
            removed = int(counts[now].sum())
            shapley[at] += removed
            before |= 1 << at
            rows.append({
                "filter_order": "".join(names[i] for i in order), "step": step, "at": at,
                "kept": counts[masks & before == 0].sum(), "removed": removed, "redundant": counts[fails & gone].sum(),
                "unique_fails": counts[masks == 1 << at].sum(), **{name: n[now].sum() for name, n in losses.items()},
            })
    out = pd.DataFrame(rows)
    return out.assign(shapley=out.pop("at").map(shapley))


def audit_filters(documents: DataFrame, failures: dict[str, Column], repeats: str, labels: DataFrame, losses: dict[str, str], part: str = "lang") -> DataFrame:
    """Figures for every order of the filters, in every part of the documents.

    ``failures`` maps one-letter names to conditions on the documents'
    columns; a null condition counts as passed. ``repeats`` names the filter
    that removes texts which a smaller ``doc_id`` has, anywhere in the table.
    ``losses`` maps output columns to 0/1 columns of ``labels`` (doc_id, ...);
    they count the removed documents labelled 1. With n filters each part has
    n! * n rows, so keep them few.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails,
    the losses, shapley): documents left after the step; removed by it;
    failing its filter but removed before; failing no other filter; and
    removed by the filter in all orders together. A null text counts as empty
    and a null part as ''. Rows that repeat an id and text count each, and
    neither repeats the other. No documents give no rows.
    """
    rows = documents.withColumns({"text": F.coalesce("text", F.lit("")), "_part": F.coalesce(F.col(part), F.lit(""))})
    masks = failed_filters(rows, list(failures.values()), ["_part"])
    marks = labels.groupBy("doc_id").agg(*[F.max((F.col(c) == 1).cast("long")).alias(f"_{name}") for name, c in losses.items()])
    sums = [F.coalesce(F.sum(f"_{name}"), F.lit(0)).alias(name) for name in losses]
    counts = masks.join(marks, "doc_id", "left").groupBy("_part", "mask").agg(F.count(F.lit(1)).alias("n"), *sums)
    names = "".join(failures) + repeats

    def figures(group: pd.DataFrame) -> pd.DataFrame:
        found = order_figures(group["mask"].to_numpy(), group["n"].to_numpy(), {name: group[name].to_numpy() for name in losses}, names)
        return found.assign(part=group["_part"].iloc[0])

    columns = ["kept", "removed", "redundant", "unique_fails", *losses, "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in columns)
    return counts.groupBy("_part").applyInPandas(figures, schema)  # a part has at most one row per mask


def document_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five filters over the stored documents.

    A: fewer than 100 words. B: fewer than 80% of the words are different.
    C: over 10% capital letters. D: a symbol of code or markup. E: repeated text.
    """
    documents = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    words = let(words_of(text), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))
    without = lambda characters: F.length(text) - F.length(F.translate(text, characters, ""))
    failures = {
        "A": F.col("words.all") < 100,
        "B": 100 * F.col("words.distinct") < 80 * F.col("words.all"),
        "C": 100 * without("ABCDEFGHIJKLMNOPQRSTUVWXYZ") > 10 * F.length(text),
        "D": without("#$%&*|") > 0,
    }
    losses = {"good_lost": "quality", "toxic_lost": "toxic"}
    return audit_filters(documents.withColumn("words", words), failures, "E", read_table(spark, tables_dir, "labels"), losses)
