"""Tests for sequence packing: fill level selection and lossless round trips of token ids."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from chartlake.llm import queries
from chartlake.llm.packing import WindowsByFillLevel, Piece, pack_documents, pack_online
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.tables import read_table


def make_piece(size: int, doc_id: int = 0) -> Piece:
    return Piece(doc_id, size, 0, bytes(4 * size))


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_best_level_minimizes_sum_of_squares():
    rng, levels, counts = random.Random(1), WindowsByFillLevel(20), Counter()

    def counts_after(level: int, size: int) -> Counter:
        updated = counts - Counter([level]) + Counter([level + size])
        return Counter(
            {filled: count for filled, count in updated.items() if filled < 20}
        )

    for size in rng.choices(range(3, 21), k=2000):
        candidates = [
            level for level in sorted({0, *counts}, reverse=True) if level + size <= 20
        ]
        best = min(
            candidates,
            key=lambda level: sum(n * n for n in counts_after(level, size).values()),
        )
        assert levels.best_level(size) == best
        levels.place(make_piece(size))
        counts = counts_after(best, size)


def test_splits_documents_to_fill_gaps_only_when_requested():
    sizes = random.Random(2).choices(range(34, 64), k=1000)
    unsplit_windows, split_windows = (
        list(
            pack_online(
                (make_piece(size, n) for n, size in enumerate(sizes)), 64, max_gap
            )
        )
        for max_gap in (64, 0)
    )
    assert sorted(
        len(piece) for window in unsplit_windows for piece in window
    ) == sorted(sizes)
    assert sum(len(piece) for window in split_windows for piece in window) == sum(sizes)
    assert sum(sizes) > 0.98 * 64 * len(split_windows)


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_packed_sequences_round_trip_every_document(spark, name, by_word):
    gen, path = TextGenerator(3), tokenizer_path(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *(gen.text(n % 4, "south") for n in range(60)),
        gen.line(20_000),
    ]
    docs = documents(spark, texts).coalesce(2)
    sequences = pack_documents(
        docs, path, 1, pad_id=2, capacity=128, by_word=by_word
    ).collect()

    parts = defaultdict(dict)
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset and piece.length > 0
            offset += piece.length
            parts[piece.doc_id, piece.doc_tokens][piece.start] = ids[
                piece.offset : offset
            ]
        assert offset == sequence.n_tokens <= 128
        assert ids[offset:] == ([] if offset.bit_count() == 1 else [2] * (128 - offset))
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)

    encode = Tokenizer.from_file(path).encode
    expected = [
        [*encode(text or "", add_special_tokens=False).ids, 1] for text in texts
    ]
    rebuilt = {
        key: [i for start in sorted(ids) for i in ids[start]]
        for key, ids in parts.items()
    }
    assert rebuilt == {(n, len(ids)): ids for n, ids in enumerate(expected)}


def test_packed_sample_has_valid_checksums_and_low_padding(spark, sample_dir):
    encode = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json")).encode
    token_ids = {
        doc["doc_id"]: np.array(
            [*encode(doc["text"], add_special_tokens=False).ids, 1], "<u4"
        )
        for doc in read_table(sample_dir, "documents")
    }
    pieces = queries.packed_documents(spark, sample_dir).collect()
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    n_packed_tokens = sum(piece.length for piece in pieces)
    assert n_packed_tokens == sum(map(len, token_ids.values()))
    assert n_packed_tokens > 0.995 * 2048 * len({piece.sequence_id for piece in pieces})
