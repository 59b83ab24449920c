"""URL filtering with a cascade of Bloom filters.

A rule list names hosts and path prefixes. Testing a page's candidate keys
against the list needs no join: the list is encoded in a cascade of Bloom
filters. Level 1 holds the listed keys. Level 2 holds the keys of the corpus
that level 1 takes for listed by mistake, level 3 the listed keys that level 2
takes for mistakes, and so on until a level makes no mistake. Since every key
of the corpus took part in the construction, the answers for it are exact.

The size of the cascade is bounded by the rule list: level 1 gets as many bits
per rule as it takes to let through fewer foreign keys than there are rules,
so it grows with the logarithm of the corpus only.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foliolake.llm.stored import stored
from foliolake.workspace import read_table

#: (host, path prefix, verdict). A rule also covers the subdomains of its host.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

AFTER_SCHEME = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; '' without ``://``."""
    host = F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; '' without ``://``."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


@dataclass(frozen=True)
class BloomLevel:
    """One Bloom filter: its bits as an array of 64-bit words in a one-row frame."""

    bits: DataFrame
    n_words: int
    n_hashes: int
    seed: int

    def positions(self, key: Column) -> list[Column]:
        return [
            F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.n_words * 64)) for i in range(self.n_hashes)
        ]

    def holds(self, key: Column, words: Column) -> Column:
        tests = [F.getbit(F.get(words, F.floor(p / 64).cast("int")), (p % 64).cast("int")) == 1 for p in self.positions(key)]
        result = tests[0]
        for test in tests[1:]:
            result = result & test
        return result


def build_level(keys: DataFrame, n_keys: int, false_share: float, seed: int) -> BloomLevel:
    """A Bloom filter over the ``key`` column that lets through about ``false_share`` of other keys."""
    n_hashes = max(1, round(math.log2(1 / false_share)))
    n_words = math.ceil(n_keys * n_hashes / math.log(2) / 64)
    level = BloomLevel(keys, n_words, n_hashes, seed)
    set_bits = (
        keys.select(F.explode(F.array(*level.positions(F.col("key")))).alias("p"))
        .groupBy(F.floor(F.col("p") / 64).alias("id"))
        .agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("p") % 64).cast("int"))).alias("word"))
    )
    every_word = keys.sparkSession.range(n_words).join(set_bits, "id", "left")
    bits = every_word.agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word")))),
            lambda w: w["word"],
        ).alias("bits")
    )
    return BloomLevel(stored(bits, "bloom-level"), n_words, n_hashes, seed)


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomLevel]:
    """Levels that tell, for every ``key`` of ``universe`` or ``listed``, whether it is listed.

    Both frames hold distinct keys. An empty list gives no level.
    """
    inside, outside = listed, universe.join(listed, "key", "left_anti")
    n_inside, n_outside = inside.count(), universe.count()
    levels: list[BloomLevel] = []
    while n_inside:
        share = 0.5 if levels else min(0.5, n_inside / max(1.0, 1.5 * n_outside))
        level = build_level(inside, n_inside, share, len(levels))
        levels.append(level)
        mistaken = outside.select("key", level.bits.scalar().alias("bits")).where(level.holds(F.col("key"), F.col("bits")))
        mistaken = stored(mistaken.select("key"), "bloom-mistakes")
        inside, outside, n_inside, n_outside = mistaken, inside, mistaken.count(), n_inside
    return levels


def is_listed(key: Column, levels: list[BloomLevel], bits: list[Column]) -> Column:
    """The cascade's answer: the first level that lacks the key decides."""
    answer = F.lit(len(levels) % 2 == 1)
    for i in reversed(range(len(levels))):
        answer = F.when(levels[i].holds(key, bits[i]), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def candidate_keys(host: Column, path: Column, shapes: Column) -> Column:
    """The keys that a rule on this URL could have: for each (labels, path length) of the rules, its host end and path start."""
    labels = F.split(host, r"\.")
    keys = F.transform(
        shapes,
        lambda s: F.when(
            (F.size(labels) >= s["n_labels"]) & (F.length(path) >= s["n_path"]),
            F.concat(F.array_join(F.slice(labels, -s["n_labels"], s["n_labels"]), "."), F.substring(path, F.lit(1), s["n_path"])),
        ),
    )
    return F.filter(keys, lambda k: k.isNotNull())


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """(key, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict`` ('allow' or 'block'); rows
    with a null are ignored, and of contradicting rules the block counts. The
    longest fitting rule decides; where none fits, ``rule`` is null and the
    verdict is ``default``. A null URL or one without ``://`` has an empty host
    and path, which no rule fits. Repeated pages are judged each for itself.
    """
    rules = rules.select(
        F.concat(F.lower("host"), "path").alias("key"),
        F.size(F.split("host", r"\.")).alias("n_labels"),
        F.length("path").alias("n_path"),
        (F.col("verdict") == "block").alias("blocks"),
    ).dropna()
    by_key = stored(rules.groupBy("key").agg(F.max("blocks").alias("blocks")), "url-rules")
    # Host depths and path lengths in use: few, however long the rule list is.
    shapes = rules.select("n_labels", "n_path").distinct().agg(F.collect_list(F.struct("n_labels", "n_path")).alias("shapes"))
    urls = pages.select(F.col(key).alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    urls = urls.withColumn("shapes", stored(shapes, "url-rule-shapes").scalar())
    urls = urls.select("page", "host", "path", candidate_keys(F.col("host"), F.col("path"), F.col("shapes")).alias("keys"))
    universe = stored(urls.select(F.explode("keys").alias("key")).distinct(), "url-keys")

    known = build_cascade(by_key.select("key"), universe)
    blocking = build_cascade(by_key.where("blocks").select("key"), by_key.select("key"))
    bits = {f"bits_{i}": level.bits.scalar() for i, level in enumerate(known + blocking)}
    bit_columns = [F.col(name) for name in bits]
    found = F.filter("keys", lambda k: is_listed(k, known, bit_columns[: len(known)]))
    longest = F.array_max(
        F.transform(
            found,
            lambda k: F.struct(
                F.length(k).alias("n"), k.alias("rule"), is_listed(k, blocking, bit_columns[len(known) :]).alias("blocks")
            ),
        )
    )
    return urls.withColumns(bits).withColumn("longest", longest).select(
        F.col("page").alias(key), "host", "path", F.col("longest.rule").alias("rule"),
        F.when(F.col("longest").isNull(), default).when(F.col("longest.blocks"), "block").otherwise("allow").alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every stored page's URL by ``SITE_RULES``."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in SITE_RULES]
    rules = spark.range(1).select(F.inline(F.array(*rows)))
    return judge_urls(read_table(spark, tables_dir, "pages"), rules)
