"""Tests for similarity sketches and for document and paragraph deduplication against brute force."""

from fractions import Fraction

import numpy as np
import pytest

from chartlake.llm import linking, sketches
from chartlake.llm.near_duplicates import group_near_duplicates
from chartlake.llm.paragraphs import remove_repeated_paragraphs
from chartlake.llm.words import RaggedArray
from tests.llm import by_hand
from tests.llm.corpus import EDGE_CASE_TEXTS, TextGenerator, collect_by_id, documents


def make_near_duplicates(gen: TextGenerator) -> list[str]:
    """Generate exact duplicates and near duplicates on both sides of the similarity threshold.

    Also includes a chain of transitively similar texts and texts that share a passage.
    """
    original = gen.line(90)
    passage = gen.line(70)
    chain = gen.words(200)
    texts = [gen.edited(original, gen.randint(1, 4)) for _ in range(150)]
    texts += [f"{passage} {gen.line(gen.randint(6, 40))}" for _ in range(80)]
    texts += [" ".join(chain[start : start + 80]) for start in range(0, 120, 6)]
    for _ in range(30):
        base_text = gen.line(gen.randint(20, 120))
        texts += [
            gen.edited(base_text, gen.randint(0, 3)) for _ in range(gen.randint(1, 6))
        ]
    texts += [texts[0].upper()] * 20
    gen.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "sketcher", [sketches.min_hashes, sketches.fast_similarity_sketches]
)
@pytest.mark.parametrize("third", [1, 20, 1000])
def test_sketches_estimate_jaccard_similarity(sketcher, third):
    unions = np.random.default_rng(third).integers(
        1 << 64, size=(300, 3 * third), dtype=np.uint64
    )
    offsets = np.arange(301) * 2 * third
    a, b = (
        RaggedArray(part.ravel(), offsets)
        for part in (unions[:, third:], unions[:, :-third])
    )
    estimates = (sketcher(a, 128) == sketcher(b, 128)).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(2 / 9 / 128)


def test_singleton_set_fills_every_sketch_coordinate():
    sets = RaggedArray(np.array([1, 2], np.uint64), np.arange(3))
    first, second = sketches.fast_similarity_sketches(sets, 128)
    assert (first != second).all()


def test_tune_bands_maximizes_rows_per_band_for_target_recall():
    assert sketches.tune_bands(0.8, 1e-3, 96) == sketches.Banding(bands=18, rows=5)
    with pytest.raises(ValueError, match="at least 5 coordinates"):
        sketches.tune_bands(0.8, 1e-3, 4)


@pytest.mark.parametrize(("length", "threshold"), [(4, "4/5"), (2, "9/10")])
def test_near_duplicate_groups_match_brute_force(spark, length, threshold):
    texts = [
        *make_near_duplicates(TextGenerator(length)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    shingle_sets = [by_hand.shingles(text, length) for text in texts]
    labels = by_hand.connected_components(shingle_sets, Fraction(threshold))
    grouped = group_near_duplicates(
        documents(spark, texts), length, float(Fraction(threshold))
    )
    assert collect_by_id(grouped, "n_shingles", "component_id", "kept") == [
        (len(shingle_sets[n]), label, label == n) for n, label in enumerate(labels)
    ]


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    gen = TextGenerator(1)
    prefix = gen.line(100_000)
    suffix = gen.line(9000, "east")
    texts = ["a b c d", "a b c d e", "p q r", "p q r s", prefix, f"{prefix} {suffix}"]
    grouped = group_near_duplicates(documents(spark, texts), shingle_words=1)
    assert collect_by_id(grouped, "component_id") == [0, 0, 2, 3, 4, 5]


def test_large_clusters_need_fewer_comparisons_than_documents(spark, monkeypatch):
    gen = TextGenerator(2)
    pair_counts = []
    verify_pairs = linking._confirmed
    original, passage = gen.line(150), gen.line(100)
    texts = [original, *(gen.edited(original, gen.randint(1, 8)) for _ in range(1500))]
    texts += [f"{passage} {gen.line(20)}" for _ in range(1500)]

    def count_and_verify_pairs(pairs, *args):
        pair_counts.append(pairs.count())
        return verify_pairs(pairs, *args)

    monkeypatch.setattr(linking, "_confirmed", count_and_verify_pairs)
    groups = collect_by_id(
        group_near_duplicates(documents(spark, texts)), "component_id"
    )
    assert groups.count(0) > 500 and groups[1501:] == list(range(1501, 3001))
    assert sum(pair_counts) < len(texts)


def test_paragraph_dedup_matches_brute_force(spark):
    gen = TextGenerator(3)
    lines = [*make_near_duplicates(gen), *["Short heading", "", " "] * 30]
    gen.shuffle(lines)
    texts = ["\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[gen.line(20)] * 2,
        *[gen.line(19)] * 2,
    ]
    cleaned = collect_by_id(
        remove_repeated_paragraphs(documents(spark, texts), passage_words=None), "text"
    )
    assert cleaned == by_hand.without_repeated_paragraphs(texts, min_words=20)
    assert cleaned[-4:] == [texts[-4], "", texts[-2], texts[-1]]


def test_removes_near_duplicate_block_of_short_lines(spark):
    gen = TextGenerator(5)
    block = "\n".join(gen.line(4) for _ in range(15))
    edited = block.split(" ")
    unique_line = gen.line(30)
    edited[22] = "changed"
    texts = [
        block,
        f"{unique_line}\n{' '.join(edited)}",
        *["a b c d e f g h\n" * 3] * 2,
    ]
    cleaned = remove_repeated_paragraphs(documents(spark, texts))
    assert collect_by_id(cleaned, "text") == [block, f"{unique_line}\n", texts[2], ""]


def test_deduplicates_short_lines_and_blocks_without_self_matches(spark):
    gen = TextGenerator(6)
    lines = ["", " ", *(gen.line(gen.randint(1, 24), "east") for _ in range(60))]
    texts = [f"title\n{gen.line(19)}", f"{gen.line(19)}\nend", *[gen.line(5)] * 2]
    texts += ["\n".join(gen.choices(lines, k=gen.randrange(7))) for _ in range(80)]
    texts += [*["a b\nc d\n\ne"] * 2, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    docs = documents(spark, texts)
    cleaned = collect_by_id(
        remove_repeated_paragraphs(docs, passage_words=None, least_words=5), "text"
    )
    assert cleaned == by_hand.without_repeated_paragraphs(
        texts, min_words=20, least_words=5
    )
    assert cleaned[:4] == [*texts[:3], ""]


def test_keeps_only_first_occurrence_of_embedded_passage(spark):
    gen, texts, bounds = TextGenerator(4), [], []
    for length in [51] * 60 + [300]:
        passage = "".join(
            word + gen.choice("     \n") for word in gen.words(length, "east")
        )
        for _ in range(3):
            prefix = f"{gen.line(gen.randrange(200))} "
            texts.append(prefix + passage + gen.line(gen.randrange(200)))
            bounds.append((len(prefix.encode()), len((prefix + passage).encode())))
    cleaned = remove_repeated_paragraphs(
        documents(spark, [*texts, *EDGE_CASE_TEXTS]), min_words=1000
    )
    rows = collect_by_id(cleaned, "removed", "text")

    for doc_id, ((spans, text), (start, end)) in enumerate(zip(rows, bounds)):
        n_removed_words = len(texts[doc_id].split()) - len(text.split())
        assert n_removed_words >= 51 if doc_id % 3 else n_removed_words == 0
        assert all(span.start <= start and end - 1 <= span.end for span in spans)
    assert [spans for spans, _ in rows[: len(texts)]] == by_hand.find_repeated_passages(
        texts, 51
    )
    assert [text for _, text in rows[len(texts) :]] == EDGE_CASE_TEXTS


@pytest.mark.parametrize("length", [1, 6, 51])
def test_passage_dedup_matches_brute_force(spark, length):
    gen = TextGenerator(length)
    source = gen.words(6 * length, "east")
    too_short = gen.line(length - 1, "south")
    texts = [" ".join(gen.choices("ab", k=4 * length)) for _ in range(10)]
    texts += [
        "x " * 3 * length,
        "p q r " * length,
        " ".join(source * 2),
        "\n".join(source).upper(),
    ]
    for _ in range(60):
        start = gen.randrange(len(source))
        excerpt = " ".join(source[start : start + gen.randint(1, 2 * length)])
        texts.append(f"{gen.line(9)} {excerpt} {gen.line(9)} {too_short} {gen.line(9)}")
    texts += [*texts[-5:], *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    gen.shuffle(texts)
    cleaned = remove_repeated_paragraphs(
        documents(spark, texts), 1000, passage_words=length
    )
    assert collect_by_id(cleaned, "removed") == by_hand.find_repeated_passages(
        texts, length
    )
