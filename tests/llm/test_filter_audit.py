"""Filter figures against a count over all documents for every order, on small made-up texts."""

from __future__ import annotations

import random
from itertools import permutations

from foliolake.llm import filter_audit
from foliolake.llm.filter_audit import document_filters
from tests.llm.tables import write_table


def failing(text: str) -> set[str]:
    words = [w for w in text.translate(str.maketrans("\t\n\x0b\x0c\r", " " * 5)).split(" ") if w]
    found = {"A"} if len(words) < 100 else set()
    if 100 * len(set(words)) < 80 * len(words):
        found.add("B")
    if 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text):
        found.add("C")
    if set(text) & set("#$%&*|"):
        found.add("D")
    return found


def brute_force(documents, labels):
    firsts = {}
    for doc_id, text, *_ in documents:
        firsts[text or ""] = min(doc_id, firsts.get(text or "", doc_id))
    fails = [(d, lang or "", failing(t or "") | ({"E"} if firsts[t or ""] < d else set())) for d, t, lang, *_ in documents]
    quality, toxic = ({d for d, *marks in labels if marks[i] == 1} for i in (0, 1))
    rows = []
    for part in {p for _, p, _ in fails}:
        own = [(d, f) for d, p, f in fails if p == part]
        per_filter = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                before = set(order[: step - 1])
                removed = [d for d, f in own if name in f and not f & before]
                per_filter[name] += len(removed)
                rows.append((
                    part, "".join(order), step, sum(not f & {*before, name} for _, f in own), len(removed),
                    sum(name in f and bool(f & before) for _, f in own), sum(f == {name} for _, f in own),
                    len(quality & {*removed}), len(toxic & {*removed}), name,
                ))
        rows = [(*r[:-1], per_filter[r[-1]]) if r[0] == part else r for r in rows]
    return sorted(rows)


def made_up_documents():
    pick = random.Random(4)
    texts = [None, "", " \n\t", "ONE", "a|b", " É" * 50]
    for _ in range(60):
        words = [pick.choice(["w", "Word", "x%", "LOUD"]) + str(pick.randrange(10 ** pick.randrange(1, 5))) for _ in range(pick.randrange(60, 160))]
        texts.append(pick.choice([" ", "\n", "\x0b "]).join(words))
    texts.append(" ".join(f"t{i}" for i in range(30_000)))
    rows = [(i, t, pick.choice(["en", "de", None, ""]), "clash", 7) for i, t in enumerate(texts)]
    return rows + [(1000 - i, *pick.choice(rows)[1:]) for i in range(80)] + [(2000 + i, "copy " * 120, "en", None, None) for i in range(40)]


def test_figures_equal_a_count_for_every_order(spark, tmp_path):
    documents = made_up_documents()
    labels = [(d, d % 3 % 2, None if d % 5 == 0 else d % 2) for d, *_ in documents if d % 4]
    write_table(spark, tmp_path, "documents", documents, "doc_id long, text string, lang string, hash string, mask int")
    write_table(spark, tmp_path, "labels", labels, "doc_id long, quality int, toxic int")
    columns = "part filter_order step kept removed redundant unique_fails good_lost toxic_lost shapley".split()
    want = brute_force(documents, labels)
    assert sorted(map(tuple, document_filters(spark, str(tmp_path)).select(*columns).collect())) == want


def test_texts_dealt_out_by_block_give_the_same(spark, tmp_path, monkeypatch):
    documents = made_up_documents()
    write_table(spark, tmp_path, "documents", documents, "doc_id long, text string, lang string, hash string, mask int")
    write_table(spark, tmp_path, "labels", [], "doc_id long, quality int, toxic int")
    sent = sorted(document_filters(spark, str(tmp_path)).collect())
    monkeypatch.setattr(filter_audit, "MOST_SENT", 0)
    assert sorted(document_filters(spark, str(tmp_path)).collect()) == sent


def test_rows_that_repeat_an_id_do_not_repeat_each_other(spark, tmp_path):
    rows = [(5, "same", "en"), (5, "same", "en"), (5, "other", "en"), (6, "other", "en")]
    write_table(spark, tmp_path, "documents", rows, "doc_id long, text string, lang string")
    write_table(spark, tmp_path, "labels", [], "doc_id long, quality int, toxic int")
    found = document_filters(spark, str(tmp_path)).where("filter_order = 'EABCD' and step = 1").collect()
    assert [(r.kept, r.removed) for r in found] == [(3, 1)]
    write_table(spark, tmp_path / "none", "documents", [], "doc_id long, text string, lang string")
    write_table(spark, tmp_path / "none", "labels", [], "doc_id long, quality int, toxic int")
    assert document_filters(spark, str(tmp_path / "none")).count() == 0
