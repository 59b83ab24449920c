"""64-bit hashes of the words of many texts at once, computed on Arrow's text buffers.

A word is a run of characters other than ASCII white space, with A-Z
lower-cased. A word's hash is a polynomial over its bytes, mixed; differences
of running sums give it for all words of a batch without a loop over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time; a single longer text is taken whole.
CHUNK_BYTES = 1_000_000

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: White space and ASCII punctuation.
PUNCTUATION = SPACES | np.isin(np.arange(256), list(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"))
_lower = np.arange(256)
_lower[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)[_lower]
_powers: dict[int, np.ndarray] = {}


def powers(factor: int, n: int) -> np.ndarray:
    """factor**0, factor**1, ... modulo 2**64; at least ``n`` of them."""
    known = _powers.get(factor)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), factor, np.uint64)
        steps[0] = 1
        known = _powers[factor] = np.cumprod(steps, dtype=np.uint64)
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers over the whole word; equal values stay equal."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def hash_words(texts: pa.Array, between: np.ndarray = SPACES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, word hashes, words per text) for chunks of the texts, in order. Null texts have no words.

    ``between`` tells which of the 256 bytes separate words.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        bounds = offsets[first : last + 1] - offsets[first]
        yield (first, *_hash_chunk(data[offsets[first] : offsets[last]], bounds, between))
        first = last


def _hash_chunk(data: np.ndarray, bounds: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    letter = ~between[data]
    starting, ending = letter.copy(), letter.copy()
    starting[1:] &= ~letter[:-1]
    ending[:-1] &= ~letter[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # words end with their text
    starting[edges] = letter[edges]
    ending[edges - 1] = letter[edges - 1]
    starts, ends = np.flatnonzero(starting), np.flatnonzero(ending) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers(_FACTOR, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data) + 1)[starts])
    return hashes, np.diff(np.searchsorted(starts, bounds))
