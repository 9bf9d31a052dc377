"""Tests for line and substring deduplication against brute-force reference implementations."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm import substrings
from chartlake.llm.lines import remove_repeated_lines
from chartlake.llm.substrings import remove_repeated_substrings
from chartlake.llm.suffix_arrays import SuffixArray
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, documents


@pytest.mark.parametrize(("min_lines", "gram_lines"), [(1, 1), (3, 2), (6, 2)])
def test_winnowing_finds_all_repeated_runs(spark, min_lines, gram_lines):
    gen = TextGenerator(min_lines)
    lines = ["a", "b", "c", " c\r", "d", "e", "", " "]
    texts = ["\n".join(gen.choices(lines, k=gen.randrange(25))) for _ in range(120)]
    texts += [
        *EDGE_CASE_TEXTS,
        "\n".join(map(str, [*range(20_000), *range(19_990, 20_000)])),
    ]
    deduped_df = remove_repeated_lines(documents(spark, texts), min_lines, gram_lines)
    assert collect_by_id(deduped_df, "text") == by_hand.without_repeated_lines(
        texts, min_lines
    )


def test_removes_entire_run_when_fingerprint_first_occurs_in_different_run(spark):
    texts = ["a\nb\nx\nb\nc\ny\nc\nd", "a\nb\nc\nd", "top\na\nb\n\nc\nd\nend", "a\nb"]
    deduped_df = remove_repeated_lines(documents(spark, texts))
    assert collect_by_id(deduped_df, "text", "removed") == [
        (texts[0], []),
        (texts[1], []),
        ("top\nend", [(1, 6)]),
        (texts[3], []),
    ]


@pytest.mark.parametrize(
    ("min_lines", "min_words"), [(1, 5), (2, 7), (3, 10), (5, 14), (4, 1)]
)
def test_removes_short_runs_that_reach_min_words(spark, min_lines, min_words):
    gen = TextGenerator(min_words)
    lines = [
        "",
        "a \t b",
        *(gen.line(count) for count in (1, 1, 3, 4, 5, 5, 6, 9, 10, 14)),
    ]
    texts = ["\n".join(gen.choices(lines, k=gen.randrange(9))) for _ in range(150)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    deduped_df = remove_repeated_lines(
        documents(spark, texts), min_lines, min_words=min_words
    )
    assert collect_by_id(deduped_df, "text") == by_hand.without_repeated_lines(
        texts, min_lines, min_words
    )


def test_removes_single_repeated_line_with_at_least_51_words(spark):
    gen = TextGenerator(5)
    short_line, long_line = gen.line(50), gen.line(51)
    texts = [f"{short_line}\na\n{long_line}", f"b\n{short_line}\nc\n{long_line}\nd"]
    deduped_df = remove_repeated_lines(documents(spark, texts))
    assert collect_by_id(deduped_df, "text") == [texts[0], f"b\n{short_line}\nc\nd"]


@pytest.mark.parametrize(("min_lines", "min_copies"), [(1, 3), (2, 3), (3, 5)])
def test_removes_short_lines_that_reach_min_copies(spark, min_lines, min_copies):
    gen = TextGenerator(min_lines)
    lines = ["", " ", *(gen.line(gen.randint(1, 6)) for _ in range(200))]
    texts = ["\n".join(gen.choices(lines, k=gen.randrange(9))) for _ in range(150)]
    texts += [*texts[:10], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    deduped_df = remove_repeated_lines(
        documents(spark, texts), min_lines, 1, 5, min_copies
    )
    assert collect_by_id(deduped_df, "text") == by_hand.without_repeated_lines(
        texts, min_lines, 5, min_copies
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(b"\0ab"), min_size=20, max_size=90), st.integers(1, 20))
def test_longest_previous_factors(text, depth):
    windows = by_hand.windows(text, depth)
    suffix_array = SuffixArray(np.array(text, np.uint8), np.arange(len(windows)), depth)
    assert suffix_array.order.tolist() == sorted(
        range(len(windows)), key=windows.__getitem__
    )
    for pos, length, source_pos in zip(
        suffix_array.order, *suffix_array.longest_previous_factors()
    ):
        lcp_lengths = [
            len(os.path.commonprefix([windows[pos], prev])) for prev in windows[:pos]
        ]
        assert length == max(lcp_lengths, default=0)
        assert length == 0 or lcp_lengths[source_pos] == length


def make_repetitive_texts(gen: TextGenerator, length: int) -> list[str]:
    """Generate duplicates, texts sharing about ``length`` characters, and self-repeating texts."""
    source = gen.line(length * 2, "east")
    passage = gen.line(length)[: length - 1]
    texts = [source, source, *(gen.edited(source, 2) for _ in range(6))]
    for _ in range(40):
        start = gen.randrange(len(source))
        texts.append(gen.line(5) + source[start : start + gen.randint(1, 2 * length)])
        texts.append(f"{gen.line(length // 8)}{passage}{gen.line(length // 8)}")
    texts += ["a" * length, "b" * (length + 1), "cde" * 2 * length, "f" * 7 * length]
    repeated_line = gen.line(length)
    return [
        *texts,
        f"{repeated_line}|{repeated_line}",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.parametrize(
    ("length", "keep_first", "shard_bytes"),
    [(400, False, 1 << 18), (400, True, 4000), (40, False, 300), (1, True, 1000)],
)
def test_substring_deduplication_matches_brute_force(
    spark, length, keep_first, shard_bytes
):
    texts = make_repetitive_texts(TextGenerator(length), length)
    deduped_df = remove_repeated_substrings(
        documents(spark, texts), length, keep_first, shard_bytes
    )
    assert collect_by_id(
        deduped_df, "removed", "kept"
    ) == by_hand.remove_repeated_bytes(texts, length, keep_first)


def test_substring_deduplication_respects_document_and_character_boundaries(spark):
    texts = ["abcd", "efgh", "cdef", "é-xyz-é", "ĩ-xyz-è"]
    deduped_df = remove_repeated_substrings(documents(spark, texts), min_bytes=4)
    assert collect_by_id(deduped_df, "text") == [*texts[:4], "ĩè"]
    assert collect_by_id(deduped_df, "kept")[4] == b"\xc4\xa8"


def test_shards_stay_within_size_limit_when_all_documents_share_a_passage(
    spark, monkeypatch
):
    gen = TextGenerator(1)
    max_shard_loads = []
    original_matches = substrings._matches
    passage = gen.line(100)[:390]
    texts = [f"{gen.line(60)}{passage}{gen.line(60)}" for _ in range(300)]

    def matches_spy(segments_df, *args):
        max_shard_loads.append(
            segments_df.selectExpr("coalesce(max(load), 0)").first()[0]
        )
        return original_matches(segments_df, *args)

    monkeypatch.setattr(substrings, "_matches", matches_spy)
    remove_repeated_substrings(documents(spark, texts), shard_bytes=20_000)
    assert len(max_shard_loads) > 1 and max(max_shard_loads) <= 20_000
