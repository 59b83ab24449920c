"""Quality rules for documents, compiled from a threshold table into one projection.

Each rule bounds one measure of a text. ``judge_quality`` turns the table into
plain column expressions, so the whole filter is a scan without a shuffle and
without user functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.llm.columns import SPACES, let, words_of
from foliolake.workspace import read_table

SYMBOLS = "#*$%&|<>"

#: Very frequent words of English, German, French and Spanish, as written inside a sentence.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "was", "for", "with", "be", "have", "this", "not",
    "der", "die", "das", "und", "ist", "von", "zu", "den", "mit", "ein", "eine", "nicht", "für", "auf",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "en", "que", "dans", "pour", "par",
    "el", "los", "las", "y", "que", "del", "con", "por", "para", "una", "es", "se",
]


class Rule(NamedTuple):
    """A text fails when ``measure`` is below ``least`` or above ``most``."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None


#: The basic rules; they decide ``base_failed``.
BASE_RULES = [
    Rule("too_short", "n_words", least=50),
    Rule("repetitive", "repeat_word_share", most=0.5),
]

#: The further rules; a text that breaks any of them is dropped as well.
RULES = [
    Rule("word_length", "mean_word_length", least=2, most=20),
    Rule("symbols", "symbols_per_word", most=0.2),
    Rule("stop_words", "stop_word_share", least=0.005),
    Rule("repeated_lines", "dup_line_share", most=0.5),
]


def repeated_window_words(words: Column, grams: Column, width: int = 3) -> Column:
    """Words inside windows that occur at least twice; ``grams`` holds the window at each start.

    Sorting the windows puts equal ones side by side, so the work grows with
    n log n, and texts without a repeated window skip it.
    """
    by_gram = F.array_sort(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def repeated(o: Column) -> Column:
        same = lambda k, g: F.coalesce(F.get(o, k)["g"] == g, F.lit(False))
        starts = F.transform(o, lambda p, k: F.when(same(k - 1, p["g"]) | same(k + 1, p["g"]), p["i"]))
        return F.array_sort(F.filter(starts, lambda i: i.isNotNull()))

    covered = F.aggregate(
        let(by_gram, repeated),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, i: F.struct((a["n"] + i + width - F.greatest(i, a["end"])).alias("n"), (i + width).alias("end")),
    )["n"]
    return F.when(F.size(F.array_distinct(grams)) == F.size(grams), 0).otherwise(covered)


def measure_texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, row, counts and shares) for every row; ``row`` holds the input row. Null texts have no words."""
    whole = F.coalesce(F.col("row")[text], F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counted = (
        documents.select(F.struct("*").alias("row"))
        .select("row", words_of(F.col("row")[text]).alias("words"), lines.alias("lines"))
        .select(
            "row", "words", "lines",
            F.transform(
                F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
                lambda w, i: F.concat_ws(" ", w, F.get("words", i + 1), F.get("words", i + 2)),
            ).alias("grams"),
        )
        .select(
            F.col("row")[key].alias("key"),
            "row",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.translate(whole, SPACES, "")).cast("long").alias("word_chars"),
            (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            repeated_window_words(F.col("words"), F.col("grams")).cast("long").alias("n_repeat_words"),
            F.size(F.filter("words", lambda w: w.isin(*sorted(set(STOP_WORDS))))).cast("long").alias("n_stop_words"),
        )
    )
    share = lambda n, of: F.col(n) / F.greatest(F.col(of), F.lit(1))
    return counted.withColumns({
        "mean_word_length": share("word_chars", "n_words"),
        "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_word_share": share("n_repeat_words", "n_words"),
    })


def broken(rule: Rule) -> Column:
    value, result = F.col(rule.measure), F.lit(False)
    if rule.least is not None:
        result = result | (value < rule.least)
    if rule.most is not None:
        result = result | (value > rule.most)
    return result


def judge_quality(
    documents: DataFrame, rules: list[Rule] | None = None, base: list[Rule] | None = None, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The measures of every text with ``base_failed``, ``failed`` (names of broken rules) and ``kept``.

    Null, empty and blank texts have no words, so the basic rules drop them.
    Repeated rows are judged each for itself.
    """
    base, rules = BASE_RULES if base is None else base, RULES if rules is None else rules
    judged = measure_texts(documents, key, text)
    names = F.array_compact(F.array(*[F.when(broken(r), r.name) for r in [*base, *rules]]))
    base_failed = F.lit(False)
    for rule in base:
        base_failed = base_failed | broken(rule)
    return judged.withColumn("base_failed", base_failed).withColumn("failed", names).withColumn("kept", F.size("failed") == 0)


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass all rules, with their columns as they were."""
    # A random column keeps the optimizer from moving the filter, and with it all measures, below the projection.
    judged = judge_quality(documents).select("row", "kept", F.rand().alias("at_random"))
    return judged.where(F.col("kept") & (F.col("at_random") < 1)).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every stored document."""
    return judge_quality(read_table(spark, tables_dir, "documents")).select(
        F.col("key").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_stop_words", "n_lines", "failed",
    )
