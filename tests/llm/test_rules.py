"""Tests for text signals and the false rejection bound of the calibrated quality rules."""

import math
from fractions import Fraction

from pyspark.sql import functions as F

from chartlake.llm.rules import (
    POOLED,
    QualityRule,
    binomial_cdf,
    filter_documents_by_quality,
)
from chartlake.llm.signals import compute_text_signals
from tests.llm import by_hand
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_id,
    documents,
    make_df,
)

SYMBOL_RULES = [QualityRule("symbols", "n_symbols", lenient=100, strict=1)]


def screen(spark, rows, **options):
    """Run the quality filter on documents built from (language, label, symbol count) rows."""
    gen = TextGenerator(1)
    doc_rows = [
        (n, lang, f"{gen.line(60)} {'#' * k}") for n, (lang, _, k) in enumerate(rows)
    ]
    docs_df = make_df(spark, doc_rows, doc_id="int64", lang="string", text="string")
    labels_df = make_df(
        spark, enumerate(row[1] for row in rows), doc_id="int64", quality="int32"
    )
    return filter_documents_by_quality(
        docs_df, labels_df, rules=SYMBOL_RULES, **options
    )


def test_text_signals_match_brute_force(spark):
    gen = TextGenerator(2)
    fragments = ["a ", "b ", "a\n", "b\r\n", "\n", " \n", "é😀\t", "#<|", "\v", " "]
    texts = ["".join(gen.choices(fragments, k=gen.randrange(40))) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, gen.line(100_000), "again " * 100_000]
    signals_df = documents(spark, texts).withColumn(
        "signals", compute_text_signals(F.col("text"))
    )
    for actual, text in zip(collect_by_id(signals_df, "signals"), texts):
        assert by_hand.signals(text).items() <= actual.asDict().items()


def test_binomial_cdf_matches_exact_value_for_small_and_large_holdouts(spark):
    def compute_exact_cdf(max_successes: int, trials: int) -> float:
        term = total = 19**trials
        for count in range(1, max_successes + 1):
            term = term * (trials - count + 1) // (19 * count)
            total += term
        return float(Fraction(total, 20**trials))

    cases = [(0, 1), (0, 59), (3, 100), (10, 10), (4900, 100_000)]
    cdf_df = make_df(spark, cases, k="int64", n="int64").select(
        binomial_cdf(F.col("k"), F.col("n"), 0.05)
    )
    for (actual,), case in zip(cdf_df.collect(), cases):
        assert math.isclose(actual, compute_exact_cdf(*case), rel_tol=1e-8)


def test_base_rules_at_boundary_values(spark):
    unique_words = [f"w{n}" for n in range(50)]
    word_lists = [
        unique_words[:49],
        unique_words,
        ["x"] * 50 + unique_words,
        ["x"] * 51 + unique_words,
    ]
    labels_df = make_df(spark, [], doc_id="int64", quality="int32")
    result = filter_documents_by_quality(
        documents(spark, map(" ".join, word_lists)), labels_df, strata=[]
    )
    assert collect_by_id(result.verdicts, "base_failed") == [True, False, False, True]
    assert collect_by_id(result.kept, "doc_id") == [1, 2]


def test_cutoffs_are_calibrated_per_stratum(spark):
    rows = [("prose", 1, n % 3) for n in range(400)] + [("prose", 0, 30)] * 60
    rows += [("code", 1, n % 50) for n in range(400)] + [("code", 0, 90)] * 60
    rows += [(lang, 1, 0) for lang in ("rare", None) for _ in range(90)] + [
        (None, 0, 30)
    ] * 20
    unlabeled_rows = [(lang, None, 30) for lang in ("prose", "code", "rare", "unseen")]
    result = screen(spark, rows + unlabeled_rows)
    kept_flags = collect_by_id(result.verdicts, "kept")
    assert kept_flags == [label == 1 for _, label, _ in rows] + [
        False,
        True,
        False,
        False,
    ]
    strata = {row.stratum for row in result.cutoffs.collect()}
    assert strata == {'{"lang":"prose"}', '{"lang":"code"}', POOLED}


def test_false_rejection_bound_overrides_lower_error_cutoff(spark):
    positives = [("prose", 1, n % 100) for n in range(3000)]
    result = screen(
        spark, positives + [("prose", 0, 70)] * 3000, max_false_rejection=0.3
    )
    (calibration,) = result.cutoffs.collect()
    assert 70 < calibration.cutoffs.symbols < 100
    assert 0.2 < calibration.rejected / calibration.held_out < 0.3
    assert collect_by_id(result.verdicts, "kept")[: len(positives)].count(
        False
    ) < 0.3 * len(positives)


def test_rejects_no_documents_when_holdout_is_too_small(spark):
    result = screen(spark, [("prose", 1, 0)] * 40 + [("prose", 0, 500)] * 40)
    assert all(collect_by_id(result.verdicts, "kept"))
    assert [row.cutoffs.symbols for row in result.cutoffs.collect()] == [None]
