"""Quality rules, line dedup, n-gram join and mixing on small made-up documents, against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from foliolake.llm import line_dedup, mixing, ngram_join, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, words string"


def documents(spark, texts, sources=("b", "a", None)):
    """Documents with extra columns whose names operators use inside."""
    rows = [(i, t, "en", sources[i % len(sources)], len(t or ""), "r", "k", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    base = [" ".join(pick.choice("the of and red blue stone river cloud tree bird sings falls".split()) + str(pick.randrange(30)) for _ in range(60)) for _ in range(6)]
    near = [b.rsplit(" ", k)[0] + " end" * k for b in base for k in (1, 2)]
    lines = ["\n".join(b.split(" the")) for b in base[:3]]
    return [None, "", " \t\n", "one", "one", "one two three", "ONE two Three", *base, *base[:2], *near, *lines, "word " * 3000, "x\ny\nx\n\n" + base[0]]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures_match_plain_python(spark, texts):
    rows = {r["key"]: r for r in quality.judge_quality(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        w, row = words(text), rows[i]
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k for j in range(len(w) - 2) if windows[tuple(w[j : j + 3])] > 1 for k in (j, j + 1, j + 2)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\r\x0b\x0c")]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
        assert not (row.base_failed and row.kept)


def test_quality_stage_keeps_columns(spark, texts):
    docs = documents(spark, texts)
    kept = quality.keep_good_documents(docs)
    assert kept.schema == docs.schema
    good = quality.judge_quality(docs).select("key", "kept").collect()
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r["key"] for r in good if r["kept"])


def jaccard_groups(texts):
    sets = []
    for text in texts:
        w = words((text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = min(group[i], group[j])
    return [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_ngram_join_matches_all_pairs(spark, texts):
    rows = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.join_similar(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(len(texts))] == jaccard_groups(texts)


def test_deletion_neighbourhoods_find_sets_that_differ_in_one(monkeypatch):
    import numpy as np

    monkeypatch.setattr(ngram_join, "band_of", lambda number: ngram_join.Band(8, 15, 1, 2))
    pick = np.random.default_rng(1)
    for _ in range(200):
        a = np.sort(pick.integers(1, 1 << 63, 15, np.uint64))
        b = np.delete(a, pick.integers(0, 15, 2))
        assert np.intersect1d(ngram_join.segment_keys(a, 15, 3), ngram_join.segment_keys(b, len(b), 3)).size


def test_line_dedup_removes_exact_and_near_repeats(spark):
    line = " ".join(f"w{i}" for i in range(30))
    texts = [line + "\n\nonly here", "new\n" + line, line.replace("w3 ", "other "), None, "", "only here\nlast"]
    docs = documents(spark, texts)
    gone = {tuple(r) for r in line_dedup.repeated_lines(docs).collect()}
    assert gone == {(1, 1), (2, 0), (5, 0)}
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == docs.columns
    assert [r.text for r in out.orderBy("doc_id").collect()] == [texts[0], "new", "", None, "", "last"]


def test_mix_comes_near_targets_and_repeats_itself(spark):
    pick = random.Random(2)
    docs = documents(spark, ["w " * pick.randrange(1, 60) for _ in range(900)] + [None, ""])
    first = sorted(map(tuple, mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "target", "copies").collect()), key=str)
    assert first == sorted(map(tuple, mixing.mix_sources(docs).select("row.doc_id", "row.source", "size", "target", "copies").collect()), key=str)
    assert all(0 <= r[4] <= 3 for r in first)
    for source in ("a", "b", None):
        rows = [r for r in first if r[1] == source]
        assert sum(r[2] * r[4] for r in rows) == pytest.approx(rows[0][3], rel=0.01)


def test_mix_targets_share_all_words_by_weight(spark):
    sizes = {"a": 10, "b": 1000, "c": 50, "d": 7, None: 400}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(order)}
    full: set = set()
    while True:  # sources that would exceed three times their size are filled, the others share the rest
        rest = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        want = {s: 3 * sizes[s] if s in full else rest * weight[s] / sum(w for t, w in weight.items() if t not in full) for s in sizes}
        over = {s for s in want if want[s] > 3 * sizes[s]}
        if not over:
            break
        full |= over
    docs = spark.createDataFrame([(i, "w " * n, s) for i, (s, n) in enumerate(sizes.items())], "doc_id long, text string, source string")
    got = {r["source"]: r["target"] for r in mixing.mix_sources(docs).select("row.source", "target").collect()}
    assert got == pytest.approx(want)


def test_mix_takes_documents_as_often_as_their_odds_say(spark):
    # 300 pairs of equal sources: one of each pair gets half its words, the other one and a half times.
    rows = [(source * 100 + i, "some words here", f"{source:03}", 1.0 + 3 * (i % 2)) for source in range(600) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double")
    mix = mixing.mix_sources(docs, weights=(1, 3), preference="liked").select("row.doc_id", "row.liked", "row.source", "inclusion", "copies").toPandas()
    assert set(mix.groupby("source")["copies"].sum()) == {10, 30}
    extra = mix["copies"] - (mix["source"].astype(int) % 2)
    for liked, part in mix.groupby("liked"):
        chance = part["inclusion"].iloc[0]
        assert chance == pytest.approx(2 / 3 if liked == 4 else 1 / 3, abs=1e-6)
        assert extra[part.index].mean() == pytest.approx(chance, abs=0.02)


def test_mix_with_odd_preferences_blank_and_long_texts(spark):
    rows = [(1, "w " * 200_000, "a", None), (2, "", "a", 1.0), (3, None, "a", -1.0), (4, "w", "b", float("inf")), (4, "w", "b", float("inf")), (5, " ", "c", float("nan"))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size double")
    mix = mixing.mix_sources(docs, preference="size")
    assert sorted(r["size"] for r in mix.select("size").collect()) == [0, 0, 0, 1, 1, 200_000]
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_empty_tables_give_no_rows(spark):
    none = documents(spark, [])
    assert quality.judge_quality(none).count() == 0
    assert ngram_join.join_similar(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert mixing.mix_sources(none).count() == 0
