"""Turning texts into token ids inside tasks."""

from __future__ import annotations

import re
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import cache, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import tokenizers

from chartlake.llm.words import RaggedArray, hash_strings, split_words, to_utf8_bytes

ID_BYTES = 4

_MAX_CACHE_BYTES = 24 << 20
_LATIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]{0,4})")
# In a byte-level vocabulary, visible Latin-1 bytes stand for themselves and the others follow on.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b
    for b in range(256)
]


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without adding special tokens.

    ``definition`` is the JSON of a tokenizer of the ``tokenizers`` library. With ``by_word``, each
    word between white space is encoded only once and then remembered. That is several times faster,
    but right only for tokenizers that drop white space and never look across it.
    """

    def __init__(self, definition: str, by_word: bool):
        tokenizer = tokenizers.Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._by_word = by_word
        self._memory = _TokenCache()
        self._merge = tokenizer.model.tokenize
        self._whole = partial(_encode_text, tokenizer)
        self._ending = cache(self._whole)
        letters = filter(_LATIN_WORD.fullmatch, map(chr, range(256)))
        probes = [
            f"{letter}Word{letter}{end}"
            for letter in letters
            for end in ("", ".", ",-!)")
        ]
        self._has_shortcut = by_word and all(
            self._shortcut(p) == self._whole(p) for p in probes
        )

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text; a null text has none."""
        return (
            self._word_by_word(texts)
            if self._by_word
            else map(self._whole, texts.to_pylist())
        )

    def _shortcut(self, word: str) -> bytes:
        """Hand a Latin word straight to the model, which takes a third of the time.

        This is used only if probes show that the tokenizer does no more to such words than
        lower-case them and split off their punctuation.
        """
        if not (parts := _LATIN_WORD.fullmatch(word)):
            return self._whole(word)
        letters = parts[1].lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(_BYTE_SYMBOLS)
        return _pack_ids([token.id for token in self._merge(letters)]) + self._ending(
            parts[2]
        )

    def _word_by_word(self, texts: pa.Array) -> Iterator[bytes]:
        words, offsets = split_words(texts)
        codes, hashes = pd.factorize(hash_strings(to_utf8_bytes(words)), sort=True)
        examples = np.empty(len(hashes), np.int64)
        examples[codes] = np.arange(len(codes))
        if self._memory.is_full():
            self._memory = _TokenCache()
        is_new = ~self._memory.knows(hashes)
        encode = self._shortcut if self._has_shortcut else self._whole
        self._memory.learn(
            hashes[is_new], map(encode, words.take(examples[is_new]).to_pylist())
        )
        ids = to_utf8_bytes(self._memory.recall(hashes).take(codes))
        return (row.tobytes() for row in RaggedArray(ids.values, ids.offsets[offsets]))


class _TokenCache:
    """The ids of words by their 64-bit hashes, which every method takes in ascending order."""

    def __init__(self):
        self._hashes = np.empty(0, np.uint64)
        self._rows = np.empty(0, np.int32)
        self._ids = bytearray()
        self._bounds = array("q", [0])

    def is_full(self) -> bool:
        return len(self._ids) > _MAX_CACHE_BYTES

    def knows(self, hashes: np.ndarray) -> np.ndarray:
        return self._hashes.searchsorted(hashes, "right") > self._hashes.searchsorted(
            hashes
        )

    def learn(self, hashes: np.ndarray, ids: Iterable[bytes]) -> None:
        places = self._hashes.searchsorted(hashes)
        self._hashes = np.insert(self._hashes, places, hashes)
        self._rows = np.insert(
            self._rows, places, len(self._rows) + np.arange(len(hashes))
        )
        for each in ids:
            self._ids += each
            self._bounds.append(len(self._ids))

    def recall(self, hashes: np.ndarray) -> pa.Array:
        buffers = [None, pa.py_buffer(self._bounds), pa.py_buffer(self._ids)]
        known = pa.Array.from_buffers(pa.large_binary(), len(self._rows), buffers)
        return known.take(self._rows[self._hashes.searchsorted(hashes)])


def _encode_text(tokenizer: tokenizers.Tokenizer, text: str | None) -> bytes:
    return _pack_ids(tokenizer.encode(text or "", add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
