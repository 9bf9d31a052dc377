"""Quality rules calibrated to bound the false rejection rate (Angelopoulos et al., 2021).

Each rule has a grid of cutoffs, indexed by step from lenient to strict. A training split of the
labelled documents selects the candidate step with the fewest errors per stratum and rule. On the
remaining holdout, all rules are tightened together towards their candidates for as long as an exact
binomial test shows that the false rejection rate is within tolerance. Fixed-sequence testing and a
Bonferroni correction across strata make the guarantee hold for all steps and strata simultaneously.

Only DataFrame operations are used; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.documents import anti_join
from chartlake.llm.signals import compute_text_signals
from chartlake.operators.joins import broadcast_if_small, skew_join
from chartlake.workspace import Store, materialize_to_parquet, working_tables

POOLED = "pooled"

_STEPS = 16
_PROPOSING_ONE_IN = 3
_PROPOSAL_SAMPLE_ONE_IN = 1 << 12
_BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"


@dataclass(frozen=True)
class QualityRule:
    """Reject a text if ``measure``, an SQL expression over its signals, exceeds a cutoff."""

    name: str
    measure: str
    lenient: float
    strict: float

    def ladder(self) -> list[float]:
        """Return geometrically spaced cutoffs for steps 1 and up. Step 0 disables the rule."""
        ratio = self.strict / self.lenient
        return [self.lenient * ratio ** (step / (_STEPS - 1)) for step in range(_STEPS)]


DEFAULT_RULES = (
    QualityRule("symbols", "try_divide(n_symbols, word_chars)", 0.3, 0.02),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.7, 0.15),
    QualityRule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.5, 0.3),
    QualityRule("word_length", "try_divide(word_chars, n_words)", 30, 10),
)


@dataclass(frozen=True)
class ScreeningResult:
    """The result of ``filter_documents_by_quality``.

    ``verdicts`` has one row per input row: ``doc_id``, the counts from ``compute_text_signals``,
    ``base_failed``, ``kept``, ``failed_rules``, ``stratum`` and a hash ``key`` of text and stratum.
    ``cutoffs`` has one row per ``stratum``: the ``cutoffs`` by rule (null if disabled), the number
    of ``held_out`` good documents and how many of those were ``rejected``. ``kept`` has the input
    rows that pass.
    """

    verdicts: DataFrame
    cutoffs: DataFrame
    kept: DataFrame


def filter_documents_by_quality(
    docs: DataFrame,
    labels: DataFrame,
    strata: Sequence[str] = ("lang",),
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    max_false_rejection: float = 0.05,
    error_probability: float = 0.05,
    min_labels: int = 150,
) -> ScreeningResult:
    """Filter documents using the base rules and cutoffs calibrated on ``labels``.

    The base rules reject texts with fewer than 50 words (including null and empty texts) or with
    more than half of their words in repeated trigrams. Among good documents that pass them, the
    rejection rate is at most ``max_false_rejection`` in every stratum, with confidence
    ``1 - error_probability``, provided that the labelled texts are a random sample.

    A stratum is a combination of values of the ``strata`` columns, with null treated as a value.
    Strata with fewer than ``min_labels`` good texts are pooled, and the guarantee covers only the
    pool as a whole. If no step passes the holdout test, only the base rules apply. ``quality`` is 1
    for good and 0 for bad; other labels are ignored. Duplicate texts count as one sample, which is
    good if any duplicate is. A verdict depends only on text and stratum, even if ``doc_id`` is null
    or duplicated.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_probability < 0.5):
        raise ValueError(
            "max_false_rejection must lie in (0, 1) and error_probability in (0, 0.5)"
        )
    stratum = F.to_json(F.struct(*strata))
    key = F.md5(F.concat_ws("\n", stratum, "text"))
    signals = F.inline(F.array(compute_text_signals(F.col("text"))))
    signals_df = materialize_to_parquet(
        docs.select("doc_id", signals, stratum.alias("stratum"), key.alias("key"))
    )
    signals_df = signals_df.withColumns(
        {"base_failed": F.expr(_BASE_FAILED), "fails_at": _first_failing_steps(rules)}
    )

    with working_tables(docs.sparkSession) as store:
        samples = store(_get_labelled_samples(signals_df, labels))
        good_counts = samples.where("is_good").groupBy("stratum").count()
        large_strata = materialize_to_parquet(
            good_counts.where(F.col("count") >= min_labels)
        )
        steps = _validate_steps_on_holdout(
            store(_pool_small_strata(samples, large_strata)),
            max_false_rejection,
            error_probability,
            store,
        )
        steps = materialize_to_parquet(steps)

    steps_lookup = broadcast_if_small(steps.select("stratum", "steps"))
    joined = skew_join(
        _pool_small_strata(signals_df, large_strata), steps_lookup, ["stratum"], "left"
    )
    fail_conditions = (
        F.expr(f"fails_at[{i}] <= steps[{i}]") for i in range(len(rules))
    )
    failed_rules = F.array_compact(
        F.array(
            *(F.when(cond, rule.name) for cond, rule in zip(fail_conditions, rules))
        )
    )
    verdicts = (
        joined.withColumn("failed_rules", failed_rules)
        .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop("fails_at", "steps")
    )
    return ScreeningResult(
        verdicts, _steps_to_cutoffs(steps, rules), _filter_accepted(docs, key, verdicts)
    )


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Compute the exact binomial CDF at ``successes``, summing in log space to avoid underflow.

    The result is below a significance level if and only if the Clopper-Pearson upper bound at that
    level is below ``p``.
    """

    def make_accumulator(log_term: Column, log_total: Column) -> Column:
        return F.struct(log_term.alias("term"), log_total.alias("total"))

    def add_term(acc: Column, k: Column) -> Column:
        log_term = acc.term + F.log((trials - k + 1) / k * (p / (1 - p)))
        log_total = F.greatest(log_term, acc.total) + F.log1p(
            F.exp(-F.abs(log_term - acc.total))
        )
        return F.when(k > 0, make_accumulator(log_term, log_total)).otherwise(acc)

    def add_block(acc: Column, start: Column) -> Column:
        counts = F.sequence(
            start, F.least(start + _PROPOSAL_SAMPLE_ONE_IN - 1, successes)
        )
        return F.aggregate(counts, acc, add_term)

    log_pmf_zero = trials * math.log1p(-p)
    block_starts = F.sequence(F.lit(0), successes, F.lit(_PROPOSAL_SAMPLE_ONE_IN))
    return F.exp(
        F.aggregate(
            block_starts, make_accumulator(log_pmf_zero, log_pmf_zero), add_block
        ).total
    )


def _first_failing_steps(rules: Sequence[QualityRule]) -> Column:
    """Return the first step at which each rule rejects the text, or ``_STEPS + 1`` if none does."""

    def first_failing_step(rule: QualityRule) -> Column:
        exceeded = F.filter(
            F.lit(rule.ladder()), lambda cutoff: F.expr(rule.measure) > cutoff
        )
        return _STEPS + 1 - F.size(exceeded)

    return F.array(*map(first_failing_step, rules))


def _get_labelled_samples(signals_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return distinct labelled texts that pass the base rules; ``proposes`` flags training rows."""
    valid_labels = (
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    )
    labelled = skew_join(signals_df.where("NOT base_failed"), valid_labels, ["doc_id"])
    is_good = F.expr("max(quality) = 1 AS is_good")
    samples = labelled.groupBy("key", "stratum", "fails_at").agg(is_good)
    return samples.withColumn("proposes", F.crc32("key") % _PROPOSING_ONE_IN == 0).drop(
        "key"
    )


def _pool_small_strata(df: DataFrame, large_strata: DataFrame) -> DataFrame:
    """Set ``stratum`` to ``POOLED`` for rows whose stratum is not in ``large_strata``."""
    joined = skew_join(df, broadcast_if_small(large_strata), ["stratum"], "left")
    return joined.withColumn("stratum", F.nvl2("count", "stratum", F.lit(POOLED))).drop(
        "count"
    )


def _explode_steps(counts: DataFrame) -> DataFrame:
    """Explode to one row per ``step``; ``rejects`` flags whether the step rejects those samples."""
    steps = counts.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(_STEPS))))
    return steps.withColumn("rejects", F.expr("fails_at <= step"))


def _select_candidate_steps(samples: DataFrame) -> DataFrame:
    """Select the step with the fewest errors per stratum and rule, taking the median of ties."""
    by_rule = samples.selectExpr(
        "stratum", "is_good", "posexplode(fails_at) AS (rule, fails_at)"
    )
    error_counts = (
        _explode_steps(by_rule.groupBy(*by_rule.columns).count())
        .groupBy("stratum", "rule", "step")
        .agg(F.expr("sum(if(rejects = is_good, count, 0)) AS mistakes"))
        .withColumn(
            "fewest", F.min("mistakes").over(Window.partitionBy("stratum", "rule"))
        )
    )
    best_steps = error_counts.where("mistakes = fewest").groupBy("stratum", "rule")
    medians = best_steps.agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY step) AS step")
    )
    steps_by_rule = F.expr(
        "sort_array(collect_list(struct(rule, int(step) AS step))).step"
    )
    return medians.groupBy("stratum").agg(steps_by_rule.alias("proposed"))


def _validate_steps_on_holdout(
    samples: DataFrame,
    max_false_rejection: float,
    error_probability: float,
    store: Store,
) -> DataFrame:
    """Return the strictest ``steps`` reached in each stratum before a holdout test fails."""
    candidates = store(_select_candidate_steps(samples.where("proposes")))
    alpha = error_probability / max(candidates.count(), 1)
    holdout = skew_join(
        samples.where("is_good AND NOT proposes"), candidates, ["stratum"]
    )
    failing_steps = "zip_with(fails_at, proposed, (fails, stops) -> if(fails <= stops, fails, NULL))"
    grouped = holdout.groupBy(
        "stratum", "proposed", F.expr(f"array_min({failing_steps}) AS fails_at")
    )
    rejection_counts = (
        _explode_steps(grouped.count())
        .groupBy("stratum", "proposed", "step")
        .agg(
            F.expr("sum(count) AS held_out"),
            F.expr("sum(if(rejects, count, 0)) AS rejected"),
        )
    )
    # Rejections are monotonic in the step, so the passing steps are those before the first failure.
    p_value = binomial_cdf(F.col("rejected"), F.col("held_out"), max_false_rejection)
    passed = rejection_counts.where((F.col("step") == 0) | (p_value <= alpha))
    last_passed = passed.groupBy("stratum", "proposed", "held_out").agg(
        F.max("step").alias("step"), F.max("rejected").alias("rejected")
    )
    steps_expr = "transform(proposed, stops -> least(stops, step)) AS steps"
    return last_passed.selectExpr("stratum", steps_expr, "held_out", "rejected")


def _steps_to_cutoffs(steps: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    cutoffs = (
        F.get(F.lit(rule.ladder()), F.col("steps")[i] - 1).alias(rule.name)
        for i, rule in enumerate(rules)
    )
    return steps.select(
        "stratum", F.struct(*cutoffs).alias("cutoffs"), "held_out", "rejected"
    )


def _filter_accepted(docs: DataFrame, key: Column, verdicts: DataFrame) -> DataFrame:
    """Return the unmodified input rows whose key was not rejected."""
    rejected_keys = verdicts.where("NOT kept").select("key")
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("document"))
    return anti_join(keyed_docs, rejected_keys).select("document.*")
