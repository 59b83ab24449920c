"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

Lines are sets of words. Two lines match when they share at least 90% of their
joint words. The search is an exact set-similarity join in plain SQL functions:

* Words are ordered by rarity. Similar lines must share one of the few rarest
  words of each (prefix filter), so only those are joined.
* Line sizes and the positions of the shared word bound the possible overlap
  (length and positional filters), and so do the parities of the words' hashed
  bits. What passes is compared word by word.

Equal lines are reduced to their first occurrence beforehand. A line is first
compared with the earliest line that shares a word; only lines that this
doesn't remove are compared with all earlier ones. So a line with thousands of
near copies costs thousands of comparisons, not millions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from foliolake.llm.columns import words_of
from foliolake.llm.stored import stored
from foliolake.workspace import read_table

#: Least share of common words, in percent.
LEAST_PERCENT = 90
#: Word frequencies are kept for so many groups of hashed words, whatever the corpus: 512 kB.
RARITY_GROUPS = 1 << 16


def word_group(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(RARITY_GROUPS - 1))


def has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")


def word_rarity(documents: DataFrame) -> DataFrame:
    """One row: for each group of hashed words, the binary logarithm of how often they occur, in the top byte of a long."""
    words = documents.select(F.explode(F.split("text", " ")).alias("word"))
    counts = words.groupBy(word_group(F.xxhash64("word")).alias("id")).count()
    every = documents.sparkSession.range(RARITY_GROUPS).join(counts, "id", "left")
    size = F.call_function("shiftleft", F.length(F.bin(F.coalesce("count", F.lit(0)))).cast("long"), F.lit(56))
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", size.alias("size")))), lambda g: g["size"]).alias("rarity"))


def most_differing(n: Column, other: Column) -> Column:
    """Words that are in only one of two lines of these sizes, at most, if they match."""
    return F.floor((n + other) * (100 - LEAST_PERCENT) / (100 + LEAST_PERCENT))


def distinct_lines(documents: DataFrame) -> DataFrame:
    """Each different line with a word once: first place, word count, parity bits and rarest words, rarest first."""
    rarity = stored(word_rarity(documents), "word-rarity")
    lines = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.where(has_word(F.col("text"))).withColumn("rarity", rarity.scalar())
    # The frequency class leads, so the numeric order of the codes is the order of rarity.
    hashed = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    code = lambda h: F.get("rarity", word_group(h).cast("int")).bitwiseOR(F.call_function("shiftrightunsigned", h, F.lit(8)))
    coded = lines.select(
        "doc_id", "line", F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2"),
        F.sort_array(F.transform(F.array_distinct(hashed), code)).alias("codes"),
    )
    bit = lambda c: F.call_function("shiftleft", F.lit(1).cast("long"), c.bitwiseAND(F.lit(63)).cast("int"))
    n = F.size("codes")
    prefix = n - F.ceil(n * LEAST_PERCENT / 100).cast("int") + 1
    first = F.min(F.struct("doc_id", "line", "n", "parity", "rarest")).alias("first")
    return coded.select(
        "doc_id", "line", "h1", "h2", n.alias("n"),
        F.aggregate("codes", F.lit(0).cast("long"), lambda a, c: a.bitwiseXOR(bit(c))).alias("parity"),
        F.slice("codes", F.lit(1), prefix).alias("rarest"),
    ).groupBy("h1", "h2").agg(first).select("h1", "h2", "first.*")


def may_match(a: str, b: str) -> Column:
    """Length, positional and parity bounds on the overlap of two lines that share the word at these positions."""
    n, m, at, other_at = F.col(f"{a}.n"), F.col(f"{b}.n"), F.col(f"{a}.at"), F.col(f"{b}.at")
    after = F.least(n - at, m - other_at)
    differing = most_differing(n, m)
    return (
        (F.least(n, m) * 100 >= F.greatest(n, m) * LEAST_PERCENT)
        & (n + m - 2 * (F.least(at, other_at) + after) <= differing)
        & (F.bit_count(F.col(f"{a}.parity").bitwiseXOR(F.col(f"{b}.parity"))) <= differing)
    )


def matching(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """(doc_id, line) of the later lines of pairs whose whole word sets match."""
    place = lambda side: pairs.select(F.col(f"{side}.doc_id").alias("doc_id"), F.col(f"{side}.line").alias("line"))
    wanted = place("later").unionByName(place("earlier")).distinct().groupBy("doc_id").agg(F.collect_set("line").alias("lines"))
    texts = documents.join(wanted, "doc_id").select("doc_id", F.explode("lines").alias("line"), F.split("text", "\n").alias("all"))
    words = texts.select(F.struct("doc_id", "line").alias("place"), F.array_distinct(words_of(F.get("all", F.col("line")))).alias("words"))
    both = pairs.select(F.struct("later.doc_id", "later.line").alias("a"), F.struct("earlier.doc_id", "earlier.line").alias("b")).distinct()
    both = both.join(words.select(F.col("place").alias("a"), F.col("words").alias("of_a")), "a")
    both = both.join(words.select(F.col("place").alias("b"), F.col("words").alias("of_b")), "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    similar = 100 * common >= LEAST_PERCENT * (F.size("of_a") + F.size("of_b") - common)
    return both.where(similar).select("a.*").distinct()


def repeated_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, line) of every line that matches an earlier one, by order of document id and line number from 0.

    Lines without a word never match. ``documents`` has ``doc_id`` (unique, not
    null) and ``text``; null texts have no lines.
    """
    documents = documents.select("doc_id", "text")
    firsts = stored(distinct_lines(documents), "distinct-lines")
    rows = firsts.select(F.posexplode("rarest").alias("at", "word"), "doc_id", "line", "n", "parity")
    line = F.struct("doc_id", "line", "n", "parity", (F.col("at") + 1).alias("at"))
    of_word = Window.partitionBy("word")
    shared = rows.select("word", line.alias("later")).select(
        "word", "later", F.min("later").over(of_word).alias("earlier"), F.count(F.lit(1)).over(of_word).alias("lines")
    ).where("lines > 1")
    shared = stored(shared, "shared-rare-words")
    removed = stored(matching(shared.where("later.doc_id != earlier.doc_id or later.line != earlier.line").where(may_match("later", "earlier")), documents), "near-lines")

    # The first line of a word has been compared with all others; only further ones are still to be paired.
    further = shared.where("lines > 2 and (later.doc_id != earlier.doc_id or later.line != earlier.line)")
    left = further.select("word", "later", F.col("later.doc_id").alias("doc_id"), F.col("later.line").alias("line"))
    left = left.join(removed, ["doc_id", "line"], "left_anti").select("word", "later")
    before = F.struct("earlier.doc_id", "earlier.line") < F.struct("later.doc_id", "later.line")
    rest = left.join(further.select("word", F.col("later").alias("earlier")), "word").where(before & may_match("later", "earlier"))
    rest = stored(rest.select("later", "earlier").distinct(), "line-pairs")
    near = stored(removed.unionByName(matching(rest, documents)).distinct(), "all-near-lines")

    # A removed line goes wherever it occurs; of the others the first occurrence stays.
    kept = firsts.join(near, ["doc_id", "line"], "left_anti").select("h1", "h2", F.struct("doc_id", "line").alias("first"))
    every = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text")).where(has_word(F.col("text")))
    every = every.select("doc_id", "line", F.xxhash64("text").alias("h1"), F.xxhash64("text", F.lit(1)).alias("h2"))
    return every.join(kept, ["h1", "h2"], "left").where(F.col("first").isNull() | (F.col("first") != F.struct("doc_id", "line"))).select("doc_id", "line")


def drop_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without their repeated lines; all other columns and rows stay, also those left without text."""
    gone = repeated_lines(documents).groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("line").alias("gone"))
    joined = documents.select(F.struct("*").alias("row")).join(gone, F.col("row.doc_id") == F.col("of"), "left")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda t, i: ~F.array_contains("gone", i)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select(*[(text if c == "text" else F.col("row")[c]).alias(c) for c in documents.columns])


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored document: lines, repeated lines and their numbers."""
    documents = read_table(spark, tables_dir, "documents")
    gone = repeated_lines(documents).groupBy("doc_id").agg(F.sort_array(F.collect_list("line")).alias("repeated"))
    lines = documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
    found = F.coalesce("repeated", F.array().cast("array<int>"))
    return lines.join(gone, "doc_id", "left").select("doc_id", "n_lines", F.size(found).alias("n_repeated"), found.alias("repeated"))
