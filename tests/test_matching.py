"""Similarity joins and clustering against brute force, on titles made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from foliolake.functions import trigram_set
from foliolake.operators.components import connected_components

WORDS = ["the", "ghost", "river", "salt", "atlas", "moth", "crow", "tide", "ember", "glass"]


def grams(s: str) -> set[str]:
    return {s} if len(s) < 3 else {s[i:i + 3] for i in range(len(s) - 2)}


def titles(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    out = [" ".join(rng.choice(WORDS) for _ in range(rng.randint(1, 4))) for _ in range(n)]
    return out + ["", "ab", "a", "the ghost!", "The Ghost", "ghost the"]


def brute(left: list[tuple[str, str]], right: list[tuple[str, str]], t=0.8) -> dict:
    out = {}
    for i, a in left:
        for j, b in right:
            ga, gb = grams(a), grams(b)
            if a and b and 5 * len(ga & gb) >= 4 * len(ga | gb):
                out[(i, j)] = len(ga & gb) / len(ga | gb)
    return out


def frame(spark, named):
    df = spark.createDataFrame(named, "id string, norm string")
    return df.select("id", trigram_set(F.col("norm")).alias("tokens"))


def test_connected_components_label_with_smallest_id(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcdefg"], "id string")
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("b", "e"), ("f", "g")], "src string, dst string")
    got = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {"a": "a", "b": "b", "c": "b", "d": "b", "e": "b", "f": "f", "g": "f"}
