"""Token ids of whole texts with a byte-level BPE vocabulary, fast enough for a corpus.

Words repeat, so each worker remembers the ids of the words it has met. That
is exact: the vocabulary's split pattern always starts a new piece at a space
before a character other than white space, so a text may be encoded word by
word. Texts with other white space after a space are encoded as a whole.
"""

from __future__ import annotations

import base64
import os
from array import array

import tiktoken

#: The vocabulary's only special token. It has its own id wherever a text contains it.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Words a worker remembers before it starts anew: some 200 MB.
REMEMBERED = 1_000_000

_encoders: dict[bytes, Encoder] = {}


def read_ranks(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The vocabulary file's content (about 1 MB) from ``folder``, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Irregular(Exception):
    """White space follows a space, so the text can't be split at spaces."""


class Encoder(dict):
    """Ids by word, each word standing after a space. Ids are little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.bpe = tiktoken.Encoding(
            "byte_bpe", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs},
            special_tokens={END_OF_TEXT: END_OF_TEXT_ID},
        )

    def encode(self, text: str) -> bytes:
        return array("I", self.bpe.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace():
            raise Irregular
        ids = self.encode(" " + word)
        if len(word) <= 40:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return array("I", self.bpe.encode(text, allowed_special="all")).tobytes()
        words = text.split(" ")
        try:
            return self.encode(words[0]) + b"".join(map(self.__getitem__, words[1:]))
        except Irregular:
            return self.encode(text)


def encoder(ranks: bytes) -> Encoder:
    """This worker's encoder for a vocabulary."""
    if ranks not in _encoders:
        _encoders[ranks] = Encoder(ranks)
    return _encoders[ranks]
