"""Chat digests and unigram scores against plain Python; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest

from foliolake.llm import chat_format, language_model


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_chat_digests_are_those_of_the_original_turns(spark):
    chats = {
        1: [("user", "hi"), ("assistant", "hello\n"), ("user", None), ("assistant", "</turn> \\### User: ü")],
        2: [("system", ""), ("user", "a" * 50_000), ("assistant", "")],
        3: [("assistant", "first"), ("assistant", "first")],
    }
    rows = [(chat, i, role, text) for chat, turns in chats.items() for i, (role, text) in enumerate(turns)]
    got = chat_format.chat_digests(spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string")).collect()
    assert sorted(r["conv_id"] for r in got) == [1, 2, 3]
    for r in got:
        turns = [(role, text or "") for role, text in chats[r["conv_id"]]]
        learned = "".join(text for role, text in turns if role == "assistant")
        assert r["n_turns"] == len(turns)
        assert r["turns_sha256"] == _digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r["loss_chars"], r["loss_sha256"]) == (len(learned), _digest(learned))


def test_chat_digests_of_no_turns(spark):
    assert chat_format.chat_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0


def test_base_scores_are_smoothed_word_frequencies(spark):
    train = ["The cat sat", "the CAT ran  away", None, "", "Éa éa the"]
    texts = [*train, "the dog", "cat cat\tÉA", " \n"]
    tokens = lambda text: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")] + [None]
    counts = Counter(t for text in train for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = language_model.score_texts(frame(texts), language_model.train_model(frame(train))).collect()
    assert len(got) == len(texts)
    for r in got:
        own = tokens(texts[r["doc_id"]])
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(t in counts for t in own))
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (distinct + 1))) for t in own))
