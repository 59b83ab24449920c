"""Token files give back what the tokenizer made, on small made-up texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from foliolake.llm.token_files import document_tokens, pack_codes, read_token_files, unpack_codes, write_token_files
from tests.llm.tables import write_table


@settings(deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)))))
def test_codes_come_back(documents):
    n = np.array([len(codes) for codes in documents], np.int64)
    codes = np.array([c for own in documents for c in own], np.uint32)
    control, data = pack_codes(codes, n)
    assert [len(c) for c in control.to_pylist()] == [-(-len(own) // 4) for own in documents]
    assert unpack_codes(control, data, n).tolist() == codes.tolist()
    if len(n):
        assert unpack_codes(control[1:], data[1:], n[1:]).tolist() == codes[n[0] :].tolist()


def test_files_hold_the_ids_in_document_order(spark, tmp_path):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "a  b\n\n", "hello <|endoftext|> end", "x<|endoftext|>", "Grüße 東京  z", "long words " * 40_000]
    rows = [(1000 - 7 * i, texts[i % len(texts)], "clash", i) for i in range(60)]
    write_table(spark, tmp_path, "documents", rows, "doc_id long, text string, ids string, start int")
    start, want = 0, []
    for doc_id, text, *_ in sorted(rows):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, document_tokens(spark, str(tmp_path)).collect())) == want


def test_repeated_null_and_missing_rows(spark, tmp_path):
    schema = "doc_id long, text string"
    write_token_files(spark.createDataFrame([(1, "b"), (1, "b"), (None, "a"), (1, "b c")], schema), f"{tmp_path}/some")
    found = sorted(map(tuple, read_token_files(spark, f"{tmp_path}/some").select("start", "doc_id", "n_tokens").collect()))
    assert [r[1] for r in found] == [None, 1, 1, 1]
    assert [r[0] for r in found] == np.cumsum([0, *(r[2] for r in found)])[:-1].tolist()
    write_token_files(spark.createDataFrame([], schema), f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
