"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. What the target holds of the whole
source is taken as whole copies of every document. The rest is a sample without
replacement of fixed size in words, in which documents have unequal chances:
the inclusion odds p/(1-p) of a document are its preference times a factor that
makes the expected words those wanted. Every document gets a random number U
from its id, documents are ranked by their random odds U/(1-U) over their
inclusion odds, and the lowest ranks are taken.

The cut is at an exact rank, yet no task sorts a source: sums over rank bins
settle all but the documents around the cut, and only those are ranked one by
one. Long documents are decided first: what they miss or exceed is made up by
shorter ones, which keeps small sources near their target too.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliolake.llm.columns import word_count
from foliolake.llm.stored import stored
from foliolake.workspace import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (1, 2, 3)
MOST_COPIES = 3
#: A power of two, so that the edges of bins are exact.
RANK_BINS = 4096
#: Preferences are rounded to this many steps for each doubling, and count from 2^-20 to 2^20.
PREFERENCE_STEPS, MOST_DOUBLINGS = 8, 20


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) from one row (source, source_size) per source.

    The targets share the total size by weight. None exceeds ``most_copies``
    times its source; the excess goes to the others by weight.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_room = Window.orderBy("room", F.asc_nulls_last("source"))
    cap = F.col("source_size") * most_copies
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("weight", weight).withColumn("room", cap / F.col("weight"))
    # Words per weight if all sources with less room are full.
    before = F.coalesce(F.sum(cap).over(by_room.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = (F.sum("source_size").over(Window.partitionBy()) - before) / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    levelled = ranked.withColumn("level", level)
    common = F.max(F.when(F.col("room") > F.col("level"), F.col("level"))).over(Window.partitionBy())
    return levelled.withColumn("common", common).select(
        "source", "source_size",
        F.when(F.col("room") > F.col("level"), F.col("weight") * F.col("common")).otherwise(cap).cast("double").alias("target"),
    )


def preference_step(preference: Column) -> Column:
    """A preference on a scale of equal ratios; null ones and those not above 0 get the lowest step."""
    doublings = F.when(preference > 0, F.log2(preference.cast("double")))
    lowest, highest = F.lit(-float(MOST_DOUBLINGS)), F.lit(float(MOST_DOUBLINGS))
    return F.round(F.greatest(lowest, F.least(highest, F.coalesce(doublings, lowest))) * PREFERENCE_STEPS).cast("int")


def inclusion_factor(cells: pd.DataFrame) -> pd.DataFrame:
    """For one source, the factor that turns preferences into inclusion odds; 0 where no part of a copy is wanted."""
    share, words = cells["share"].iloc[0], cells["words"].to_numpy(float)
    preference = 2.0 ** (cells["step"].to_numpy() / PREFERENCE_STEPS)
    low, high = -200.0, 200.0
    for _ in range(80):
        middle = (low + high) / 2
        odds = 2.0**middle * preference
        low, high = (middle, high) if words @ (odds / (1 + odds)) < share * words.sum() else (low, middle)
    return pd.DataFrame({"source": cells["source"].iloc[:1], "factor": [2.0**high if share > 0 else 0.0]})


def undecided_bins(bins: pd.DataFrame) -> pd.DataFrame:
    """For one source and each size class, the rank bins that hold the cut.

    All documents in bins below ``low`` are taken, none from ``high`` on;
    ``wanted`` is how many words to take from the bins between. They are as
    many as longer documents can shift the cut.
    """
    rows, shift = [], 1.0
    for size_class, part in sorted(bins.groupby("size_class"), reverse=True):
        part = part.sort_values("bin")
        wanted, after = part["expected"].sum(), part["words"].cumsum().to_numpy()
        edges = part["bin"].to_numpy()
        first, last = np.searchsorted(after, [wanted - shift, wanted + shift])
        before = after[first - 1] if first else 0
        low = edges[first] if first < len(edges) else RANK_BINS
        high = min(edges[last] + 1, RANK_BINS) if last < len(edges) else RANK_BINS
        rows.append((part["source"].iloc[0], size_class, int(low), int(high), float(wanted - before)))
        shift = max(shift, 2.0**size_class)
    return pd.DataFrame(rows, columns=["source", "size_class", "low", "high", "wanted"])


def exact_cuts(undecided: pd.DataFrame) -> pd.DataFrame:
    """For one source and each size class, the rank below which documents are taken.

    Every class has at least one row; one without undecided documents has a
    single row with a null rank.
    """
    rows, missing = [], 0.0
    for size_class, part in sorted(undecided.groupby("size_class"), reverse=True):
        missing += part["wanted"].iloc[0]
        ranks = part.groupby("rank")["size"].sum()
        taken = np.concatenate([[0], ranks.cumsum()])
        best = int(np.abs(taken - missing).argmin())
        missing -= taken[best]
        cut = np.nextafter(ranks.index[best - 1], 2) if best else part["low"].iloc[0] / RANK_BINS
        rows.append((part["source"].iloc[0], size_class, float(cut)))
    return pd.DataFrame(rows, columns=["source", "size_class", "cut"])


def mix_sources(
    documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 0,
    key: str = "doc_id", source: str = "source", text: str = "text", preference: str | None = None,
) -> DataFrame:
    """(row, size, source_size, target, inclusion, copies) for every document; ``row`` holds the input row.

    ``copies`` is how often the mix takes the document, 0 to ``most_copies``:
    the whole copies that all documents of its source get, and one more with
    probability ``inclusion``. The odds of that copy are proportional to the
    column ``preference``, such as a quality score; by default to the square
    root of the size, so that long documents are repeated rather than stubs.

    Size is the number of words; a null or blank text has none, and gets whole
    copies only. Null is a source of its own. The choice
    depends on ids, sizes and preferences only, so reruns agree; rows that are
    equal in these are taken or left together.
    """
    rows = documents.select(F.struct("*").alias("row"))
    sized = rows.select(
        "row", F.col("row")[key].alias("key"), F.col("row")[source].alias("source"), word_count(F.col("row")[text]).alias("size")
    )
    sized = sized.withColumn("step", preference_step(F.col("row")[preference] if preference else F.sqrt("size")))
    light = stored(sized.drop("row"), "mix-sizes")
    cells = stored(light.groupBy("source", "step").agg(F.sum("size").alias("words")), "mix-preferences")
    copies_wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = source_targets(cells.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most_copies)
    targets = stored(targets.withColumns({"whole": F.floor(copies_wanted), "share": copies_wanted % 1}), "mix-targets")
    named = targets.withColumnRenamed("source", "name")
    of_source = F.col("source").eqNullSafe(F.col("name"))
    factors = cells.join(named, of_source).groupBy("source").applyInPandas(inclusion_factor, "source string, factor double")
    plan = stored(named.join(factors, of_source).drop("source"), "mix-factors")

    def ranked(df: DataFrame) -> DataFrame:
        u = (F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
        odds = F.col("factor") * F.pow(F.lit(2.0), F.col("step") / PREFERENCE_STEPS)
        # The rank q = u/(1-u) / odds as q/(1+q), from 0 to 1.
        return df.join(plan, of_source).drop("name").withColumns({
            "size_class": F.length(F.bin("size")), "inclusion": odds / (1 + odds), "rank": u / (u + (1 - u) * odds),
        })

    in_bin = F.floor(F.col("rank") * RANK_BINS)
    light = light.where("size > 0")
    bins = ranked(light).groupBy("source", "size_class", in_bin.alias("bin")).agg(
        F.sum("size").alias("words"), F.sum(F.col("size") * F.col("inclusion")).alias("expected")
    )
    bounds = bins.groupBy("source").applyInPandas(undecided_bins, "source string, size_class int, low int, high int, wanted double")
    bounds = stored(bounds, "mix-bounds")
    near = ranked(light).select(F.col("source").alias("name"), F.col("size_class").alias("of_class"), in_bin.alias("bin"), "rank", "size")
    same = of_source & (F.col("size_class") == F.col("of_class"))
    undecided = bounds.join(near, same & (F.col("bin") >= F.col("low")) & (F.col("bin") < F.col("high")), "left")
    cuts = undecided.select("source", "size_class", "low", "wanted", "rank", "size").groupBy("source").applyInPandas(
        exact_cuts, "source string, size_class int, cut double"
    )
    cuts = stored(cuts, "mix-cuts").select(F.col("source").alias("name"), F.col("size_class").alias("of_class"), "cut")
    one_more = (F.col("size") > 0) & (F.col("rank") < F.col("cut"))
    return ranked(sized).join(cuts, same, "left").select(
        "row", "size", "source_size", "target", "inclusion",
        (F.col("whole") + F.when(one_more, 1).otherwise(0)).cast("int").alias("copies"),
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The mix itself: documents with their columns as they were, repeated as often as the mix takes them."""
    mix = mix_sources(documents).where("copies > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every stored document."""
    mix = mix_sources(read_table(spark, tables_dir, "documents"))
    return mix.select("row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")
