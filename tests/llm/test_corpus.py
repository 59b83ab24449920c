"""The corpus pipeline stage by stage, and packed pieces against the tokenizer, on small made-up documents."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from foliolake.llm.packing import pack_documents
from tests.llm.tables import write_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, copy string"


def made_up_documents() -> list[tuple]:
    pick = random.Random(3)
    prose = lambda n: " ".join(pick.choice("the of and to a in is that it was for on are with as".split()) if i % 3 else f"word{pick.randrange(5000)}" for i in range(n))
    texts = [prose(pick.randrange(120, 300)) for _ in range(40)]
    # Copies whose lines break elsewhere, so that no line repeats another.
    broken = lambda text: "\n".join(" ".join(text.split()[i : i + 30]) for i in range(0, len(text.split()), 30))
    texts += [broken(texts[0]), broken(texts[1] + " end"), None, "", " \n", "too short", "spam " * 400, prose(6000)]
    return [(i, t, "en" if i % 9 else None, ["a", "b", None][i % 3], None, "clash") for i, t in enumerate(texts)]


def test_stages_keep_their_columns_and_drop_what_they_judge(spark, tmp_path):
    write_table(spark, tmp_path, "documents", made_up_documents(), SCHEMA)
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert number == 4 or docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert not kept["quality rules"] & {42, 43, 44, 45, 46} and 47 in kept["quality rules"]
    assert {0, 1} <= kept["near duplicates"] and not kept["near duplicates"] & {40, 41}
    assert kept["packing"] == kept["source mix"] <= kept["near duplicates"]


def test_pipeline_runs_on_an_empty_table(spark, tmp_path):
    write_table(spark, tmp_path, "documents", [], SCHEMA)
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [*made_up_documents(), (90, "hello <|endoftext|> end", "en", "a", 1, "")]
    want = set()
    for doc_id, text, *_ in rows:
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        ends = [len(ids) - 2048 * k for k in range(-(-len(ids) // 2048))][::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends, strict=False)):
            want.add((doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
    got = pack_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(want) and {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got} == want
    filled: dict[int, int] = {}
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 2048
