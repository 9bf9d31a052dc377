"""Tests for greedy string tiling (against brute force) and benchmark contamination detection."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlake.llm.decontamination import find_contamination
from chartlake.llm.tiling import find_greedy_tiles
from chartlake.llm.words import mix64
from tests.llm import by_hand
from tests.llm.corpus import TextGenerator, collect_by_id, documents, make_df

SEQUENCES = st.lists(st.integers(1, 3), max_size=40)


def leaks(spark, texts, items, **options) -> list[dict]:
    benchmark = make_df(spark, items, item_id="int64", text="string")
    rows = collect_by_id(
        find_contamination(documents(spark, texts), benchmark, **options), "leaks"
    )
    return [{leak.item_id: leak.coverage for leak in row} for row in rows]


@settings(database=None, deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 5))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    hashed = (mix64(np.array(tokens, np.uint64)) for tokens in (pattern, text))
    assert find_greedy_tiles(*hashed, min_match) == by_hand.tiles(
        pattern, text, min_match
    )


def test_detects_reordered_and_reformatted_items_with_at_least_half_coverage(spark):
    gen = TextGenerator(1)
    item = gen.words(40, "east")
    passages = [
        item,
        [*item[30:], "and", *item[10:20], "or", *item[:10], *item[20:30]],
        [f"“{word.upper()}”,\n" for word in item],
        item[:20],
        item[:19],
        item[:10] * 4,
        [
            word
            for start in range(0, 40, 4)
            for word in [*item[start : start + 4], "but"]
        ],
    ]
    texts = [f"{gen.text(2)} {' '.join(passage)} {gen.text(1)}" for passage in passages]
    texts.append(f"{gen.line(200_000)} {' '.join(item)}")
    items = [
        (7, " ".join(item)),
        (7, " ".join(item)),
        (8, None),
        (9, ""),
        (10, "and or but"),
    ]
    assert leaks(spark, texts, items) == [
        {7: 1},
        {7: 1},
        {7: 1},
        {7: 0.5},
        {},
        {},
        {},
        {7: 1},
    ]


def test_coverage_matches_brute_force_for_items_with_shared_prefix(spark):
    gen = TextGenerator(2)
    prefix = gen.words(8, "south")
    items = [prefix + gen.words(gen.randrange(20), "east") for _ in range(24)]
    texts = [
        gen.choice(items)[gen.randrange(9) : gen.randrange(8, 28)] for _ in range(40)
    ]

    def compute_coverage(text: list[str]) -> dict:
        lengths = [
            sum(tile[2] for tile in by_hand.tiles(item, text, 3)) for item in items
        ]
        coverages = {n: length / len(items[n]) for n, length in enumerate(lengths)}
        return {n: coverage for n, coverage in coverages.items() if coverage >= 0.5}

    actual = leaks(
        spark, map(" ".join, texts), enumerate(map(" ".join, items)), min_match=3
    )
    assert actual == list(map(compute_coverage, texts))


def test_detects_long_item_with_at_least_25_matching_words(spark):
    gen = TextGenerator(4)
    item = gen.words(250, "east")
    scattered = [
        word
        for start in range(0, 250, 50)
        for word in [*item[start : start + 5], "but"]
    ]
    passages = [item[70:170], item[:25], scattered, item[:24], item[:10] * 4]
    texts = [f"{gen.text(2)} {' '.join(passage)} {gen.text(1)}" for passage in passages]
    assert leaks(spark, texts, [(7, " ".join(item))]) == [
        {7: 0.4},
        {7: 0.1},
        {7: 0.1},
        {},
        {},
    ]


def test_shared_prefix_counts_towards_25_word_threshold_for_long_items(spark):
    gen = TextGenerator(5)
    prefix = gen.words(20, "south")
    items = [[*prefix, str(n), *gen.words(79, "east")] for n in range(24)]
    texts = [" ".join(items[3][:count]) for count in (25, 24, 20)]
    assert leaks(spark, texts, enumerate(map(" ".join, items))) == [{3: 0.25}, {}, {}]


def test_empty_benchmark_yields_no_contamination(spark):
    assert leaks(spark, [TextGenerator(3).text(1)], []) == [{}]
