"""Unsupervised probabilistic record linkage of patients (Fellegi and Sunter, 1969).

Record pairs are compared field by field. Spark counts each agreement pattern, and
expectation-maximization fits a mixture of three classes to those counts: same person, same
household, and unrelated. Without the household class, relatives who share a name and an address
would be matched as the same person.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.analytics.identity import ID_DOCUMENT_COLUMNS, paper_number
from chartlake.functions.text import non_blank
from chartlake.operators.graphs import connected_components
from chartlake.operators.joins import skew_join
from chartlake.operators.similarity import expand_to_id_pairs, find_similar_text_pairs
from chartlake.workspace import materialize

DIFFERENT, CLOSE, EQUAL, MISSING = range(4)


class FieldComparison(NamedTuple):
    """Comparison settings for a field: the maximum edit distance for a close match, and prior
    exact-match rates for same-person, same-household and unrelated pairs."""

    field: str
    close_edits: int
    equal_rates: tuple[float, float, float]


FIELD_COMPARISONS = (
    FieldComparison("first_name", 2, (0.7, 0.02, 0.01)),
    FieldComparison("last_name", 2, (0.7, 0.7, 0.01)),
    FieldComparison("birth_date", 1, (0.9, 0.02, 0.01)),
    FieldComparison("gender", 0, (0.98, 0.5, 0.5)),
    FieldComparison("address", 0, (0.7, 0.9, 0.01)),
    FieldComparison("social_security_number", 0, (0.7, 0.001, 0.001)),
    FieldComparison("drivers_license", 0, (0.5, 0.001, 0.001)),
    FieldComparison("passport_number", 0, (0.5, 0.001, 0.001)),
)


class BlockingRule(NamedTuple):
    """Selects pairs that match exactly on ``equal`` and within edit distance 2 on ``near``."""

    equal: tuple[str, ...]
    near: str = "''"


# Every pair selected by any of these rules is scored; block size is not capped.
BLOCKING_RULES = (
    *(BlockingRule((id_column,)) for id_column in ID_DOCUMENT_COLUMNS),
    BlockingRule(("birth_date", "last_name")),
    BlockingRule(("birth_date", "first_name")),
    BlockingRule(("birth_date", "address")),
    BlockingRule(("first_name", "last_name", "zip_code")),
    BlockingRule(("first_name", "address")),
    BlockingRule(("last_name", "address")),
    BlockingRule(("birth_date",), near="first_name || ' ' || last_name"),
    BlockingRule(("birth_date", "zip_code"), near="first_name"),
    BlockingRule(("address", "zip_code"), near="first_name"),
)

_PRIOR_PAIRS = 10
_EM_ITERATIONS = 50


def assign_person_ids(pairs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Set ``person_id`` on pairs above ``threshold`` to their connected component's smallest id."""
    is_match = F.col("match_probability") > threshold
    matches = pairs.where(is_match).selectExpr("patient_a AS a", "patient_b AS b")
    person_ids = connected_components(matches).toDF("patient_b", "person_id")
    joined = skew_join(pairs, person_ids, ["patient_b"], "left")
    return joined.withColumn("person_id", F.when(is_match, F.col("person_id")))


def estimate_match_probabilities(patients: DataFrame) -> DataFrame:
    """Return candidate patient id pairs with the ``match_probability`` of being the same person.

    ``match_weight`` is the corresponding log2 odds, and ``equal_fields`` lists the exact matches
    for manual review. Exact duplicates are paired only with the smallest id in their group, which
    represents the group in all other pairs.
    """
    profiles = materialize(_normalize_match_fields(patients))
    compared = materialize(
        _with_agreement_levels(_generate_candidate_pairs(profiles), profiles)
    )
    patterns = compared.groupBy("levels").count().take(4 ** len(FIELD_COMPARISONS))
    levels = np.array([row["levels"] for row in patterns], int).reshape(
        -1, len(FIELD_COMPARISONS)
    )
    shares, rates = _fit_mixture(levels, np.array([row["count"] for row in patterns]))

    p_match, p_household, p_unrelated = map(_likelihood, shares, rates)
    odds = p_match / (p_household + p_unrelated)
    fields = F.lit([comparison.field for comparison in FIELD_COMPARISONS])
    return compared.where("is_candidate").select(
        "patient_a",
        "patient_b",
        F.filter(fields, lambda _, i: F.get("levels", i) == EQUAL).alias(
            "equal_fields"
        ),
        F.log2(odds).alias("match_weight"),
        (1 - 1 / (1 + odds)).alias("match_probability"),
    )


def _normalize_match_fields(patients: DataFrame) -> DataFrame:
    """Lowercase the match fields, strip non-alphanumerics and convert empty values to null."""

    def normalize(field: str) -> Column:
        text = (
            paper_number(field)
            if field in ID_DOCUMENT_COLUMNS
            else F.col(field).cast("string")
        )
        alphanumeric = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", "")
        return F.nullif(alphanumeric, F.lit("")).alias(field)

    fields = [comparison.field for comparison in FIELD_COMPARISONS] + ["zip_code"]
    return patients.where(non_blank("patient_id")).select(
        "patient_id", *map(normalize, fields)
    )


def _generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate pairs using ``BLOCKING_RULES``. Blocking depends on field values, not on ids.

    An extra rule hashes records into small random blocks. Its pairs are not candidates, but give
    the model examples of unrelated records.
    """
    fields = profiles.drop("patient_id").columns
    deduplicated = materialize(
        profiles.groupBy(*fields).agg(F.min("patient_id").alias("first_id"))
    )
    random_rule = BlockingRule(
        (f"pmod(xxhash64({', '.join(fields)}), {deduplicated.count() + 1})",)
    )
    separator = " || '|' || "
    block_exprs = (
        f"struct({separator.join([str(rule_index), *equal])} AS block, {near} AS text)"
        for rule_index, (equal, near) in enumerate([random_rule, *BLOCKING_RULES])
    )
    members = deduplicated.selectExpr(
        "first_id", f"inline(array({', '.join(block_exprs)}))"
    ).dropna()
    is_candidate = ~F.col("block").startswith("0|")

    blocks = members.groupBy("block").count().where("count > 1")
    pairable = materialize(
        skew_join(members, blocks.select("block"), ["block"], "left_semi")
    )
    exact_blocks = pairable.where("text = ''").selectExpr(
        "block", "text", "text AS same", "0"
    )
    text_pairs = find_similar_text_pairs(
        pairable.where("text != ''"), "block", "text"
    ).union(exact_blocks.distinct())
    id_pairs = (
        expand_to_id_pairs(text_pairs, pairable)
        .groupBy("id_a", "id_b")
        .agg(F.bool_or(is_candidate))
    )

    duplicates = skew_join(profiles, deduplicated, fields, nulls_match=True).where(
        "first_id < patient_id"
    )
    eligible_ids = members.where(is_candidate).select("first_id")
    duplicates = skew_join(duplicates, eligible_ids, ["first_id"], "left_semi")
    pairs = id_pairs.union(duplicates.select("first_id", "patient_id", F.lit(True)))
    return pairs.toDF("patient_a", "patient_b", "is_candidate")


def _with_agreement_levels(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add a ``levels`` array with one agreement level per field comparison."""
    compared = pairs
    for side in "ab":
        records = profiles.selectExpr(
            f"patient_id AS patient_{side}", f"struct(*) AS {side}"
        )
        compared = skew_join(compared, records, [f"patient_{side}"])
    levels = (
        F.expr(f"""CASE WHEN a.{field} IS NULL OR b.{field} IS NULL THEN {MISSING}
                     WHEN a.{field} = b.{field} THEN {EQUAL}
                     WHEN levenshtein(a.{field}, b.{field}, {close_edits}) >= 0 THEN {CLOSE}
                     ELSE {DIFFERENT} END""")
        for field, close_edits, _ in FIELD_COMPARISONS
    )
    return compared.select(*pairs.columns, F.array(*levels).alias("levels"))


def _fit_mixture(
    levels: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate each class's mixture weight and its rates by field and level from pattern counts.

    The initial rates also act as a weak prior, which keeps the classes separate on small inputs.
    """
    equal = np.array([comparison.equal_rates for comparison in FIELD_COMPARISONS]).T
    close = (1 - equal) * equal / 2
    prior = np.stack([1 - equal - close, close, equal], axis=-1)
    observed = (levels[:, :, None] == np.arange(MISSING)).astype(float)
    shares = np.full(len(prior), 1 / len(prior))
    rates = prior
    for _ in range(_EM_ITERATIONS):
        likelihood = shares * np.exp(np.einsum("pfl,kfl->pk", observed, np.log(rates)))
        expected_counts = (
            likelihood / likelihood.sum(axis=1, keepdims=True) * counts[:, None]
        )
        level_counts = (
            np.einsum("pk,pfl->kfl", expected_counts, observed) + _PRIOR_PAIRS * prior
        )
        rates = level_counts / level_counts.sum(axis=-1, keepdims=True)
        shares = (expected_counts.sum(axis=0) + 1) / (counts.sum() + len(prior))
    return shares, rates


def _likelihood(share: float, rates: np.ndarray) -> Column:
    """Return the joint probability of a class and the row's ``levels``, ignoring missing fields."""
    factors = (
        f"array({', '.join(f'{rate}D' for rate in level_rates)}, 1D)[levels[{i}]]"
        for i, level_rates in enumerate(rates)
    )
    return F.expr(" * ".join([f"{share}D", *factors]))
