"""Cluster similar sets from LSH-banded sketches, verifying every link against the full sets.

No cluster is ever expanded into all its pairs, and none is truncated:

- Identical sets are represented by the one with the smallest id.
- Small buckets generate their candidate pairs directly.
- Members of large buckets, caused by boilerplate or large clusters of near duplicates, go through
  an exact prefix filter (Xiao et al., 2008) that considers only their rarest shingles. This prunes
  sets that merely share a passage.
- Each set is first compared with its most central candidates, which resolves most of a cluster.
  After that, only sets that are still in different components are compared.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.documents import semi_join, anti_join
from chartlake.llm.sketches import PARITY_WORDS
from chartlake.operators.graphs import connected_components
from chartlake.operators.joins import (
    broadcast_if_small,
    salted_join,
    compute_salt_count,
    skew_join,
)
from chartlake.workspace import Store

_SMALL_BUCKET_SIZE = 6
_SIZE_FILTER = "size <= other_reach AND other_size <= reach"


def cluster_similar_sets(
    sketches: DataFrame,
    get_shingles: Callable[[DataFrame], DataFrame],
    threshold: float,
    store: Store,
) -> DataFrame:
    """Map each ``id`` to the smallest id in its connected component, returned as ``component``.

    Only ids linked to a smaller id, directly or transitively, are returned. Sets are linked if
    their Jaccard similarity is at least ``threshold``. ``sketches`` is a materialized result of
    ``sketch_batch`` with a unique ``id``. ``get_shingles`` takes a materialized table of ids and
    returns their ``shingle_texts``.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    duplicates = store(_find_exact_duplicates(sketches))
    members = anti_join(sketches, duplicates.select("id")).select(
        "id", F.explode("buckets").alias("bucket")
    )
    collisions = store(_find_bucket_collisions(members))
    large_buckets = collisions.where(F.col("rank") > _SMALL_BUCKET_SIZE).select(
        "bucket"
    )
    large_bucket_ids = store(semi_join(members, large_buckets).select("id").distinct())
    pairs = store(_generate_direct_pairs(collisions, large_bucket_ids))

    candidate_ids = (
        pairs.selectExpr("explode(array(id, other_id)) AS id")
        .union(large_bucket_ids)
        .distinct()
    )
    sets = store(get_shingles(store(candidate_ids)))
    entries = store(
        _prune_prefix_entries(
            store(_select_prefix_shingles(semi_join(sets, large_bucket_ids), ratio))
        )
    )

    components = store(
        _compute_components(
            _confirmed(store(_select_initial_candidates(pairs, entries)), sets, ratio)
        )
    )
    lookup = broadcast_if_small(components)
    remaining_pairs = _filter_cross_component_pairs(pairs, lookup).union(
        _generate_cross_component_pairs(entries, sets, lookup, ratio, store)
    )
    links = store(_confirmed(store(remaining_pairs.distinct()), sets, ratio))
    if not links.isEmpty():
        components = store(_compute_components(links.union(components)))
    labelled_duplicates = _with_component(
        duplicates, broadcast_if_small(components), "other_id", "component"
    )
    return components.union(labelled_duplicates.select("id", "component"))


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate ``id`` to the smallest id with an identical set, as ``other_id``."""
    min_ids = sketches.groupBy("digest").agg(
        F.min("id").alias("other_id"), F.count("*").alias("n")
    )
    joined = skew_join(
        sketches.select("id", "digest"), min_ids.where("n > 1"), ["digest"]
    )
    return joined.where("id != other_id").select("id", "other_id")


def _find_bucket_collisions(members: DataFrame) -> DataFrame:
    """Return the first few colliding members of each bucket by ``rank``, with the ``earlier`` ids.

    Spark also applies the rank limit before the shuffle, so a large bucket cannot overload a task.
    """
    window = (
        Window.partitionBy("bucket")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = members.withColumns(
        {
            "rank": F.row_number().over(window),
            "earlier": F.collect_list("id").over(window),
        }
    )
    collisions = ranked.where(
        (F.col("rank") <= _SMALL_BUCKET_SIZE + 1) & (F.col("rank") > 1)
    )
    return collisions.withColumn("earlier", F.array_remove("earlier", F.col("id")))


def _generate_direct_pairs(
    collisions: DataFrame, large_bucket_ids: DataFrame
) -> DataFrame:
    """Generate candidate pairs from bucket collisions.

    Pairs with both ids in ``large_bucket_ids`` are skipped, as the prefix filter handles them.
    """
    pairs = collisions.select("id", F.explode("earlier").alias("other_id")).distinct()
    flags = broadcast_if_small(large_bucket_ids.withColumn("is_in_crowd", F.lit(True)))
    for id_col, flag_col in (("id", "ours"), ("other_id", "theirs")):
        pairs = skew_join(pairs, flags.toDF(id_col, flag_col), [id_col], "left")
    return pairs.where("ours IS NULL OR theirs IS NULL").select("id", "other_id")


def _select_prefix_shingles(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Select each set's prefix: the shingles that could be the rarest it shares with a similar set.

    Given the rarest shared shingle, the overlap is limited to that shingle and the set's more
    frequent ones, which bounds the other set's size by ``reach``. A set's ``centrality`` is
    proportional to its cosine similarity with the sum of all sets, so it is highest for the
    original text in a cluster of near duplicates.
    """
    postings = sets.selectExpr(
        "id", "size(shingles) AS size", "explode(shingles) AS key"
    )
    shared_keys = postings.groupBy("key").count().where("count > 1")
    frequency_desc = Window.partitionBy("id").orderBy(F.desc("count"), "key")
    overlap = F.row_number().over(frequency_desc).cast("long")
    centrality = F.sum("count").over(Window.partitionBy("id")) / F.sqrt("size")
    ranked = skew_join(postings, shared_keys, ["key"]).withColumns(
        {
            "overlap": overlap,
            "rarer": F.lead("key").over(frequency_desc),
            "centrality": centrality,
        }
    )
    num, denom = ratio.as_integer_ratio()
    prefixes = ranked.where(f"overlap * {denom} >= size * {num}L")
    max_other_size = f"overlap * {num + denom} DIV {num} - size AS reach"
    return prefixes.selectExpr(
        "key", "id", "size", "rarer", "centrality", max_other_size
    )


def _prune_prefix_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that could match on their key, adding its ``salts`` count and two ``pivots``.

    The pivots are the key's most central set overall and its most central set of the modal size.
    """
    size_stats = entries.groupBy("key", "size").agg(
        F.max("reach").alias("reach"),
        F.max(F.struct("centrality", "id")).alias("best"),
        F.count("*").alias("members"),
    )
    key_stats = size_stats.groupBy("key").agg(
        F.min("size").alias("other_size"),
        F.max("reach").alias("other_reach"),
        F.array(F.max("best"), F.max_by("best", F.struct("members", "size"))).alias(
            "pivots"
        ),
        F.sum("members").alias("members"),
    )
    joined = skew_join(entries, key_stats.where("members > 1"), ["key"]).where(
        _SIZE_FILTER
    )
    return joined.select(
        *entries.columns, "pivots", compute_salt_count(F.col("members")).alias("salts")
    )


def _select_initial_candidates(pairs: DataFrame, entries: DataFrame) -> DataFrame:
    """Pair each set with its lowest-id direct candidate and its keys' best pivot of each kind."""
    pivots = entries.selectExpr("id", "posexplode(pivots) AS (kind, pivot)").where(
        "id != pivot.id"
    )
    candidates = pivots.unionByName(pairs, allowMissingColumns=True)
    best = F.coalesce(F.max("pivot").getField("id"), F.min("other_id")).alias(
        "other_id"
    )
    return candidates.groupBy("id", "kind").agg(best).drop("kind").distinct()


def _filter_cross_component_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep the pairs whose sets are still in different components."""
    labelled = _with_component(
        _with_component(pairs, components, "id", "ours"),
        components,
        "other_id",
        "theirs",
    )
    return labelled.where("ours != theirs").select("id", "other_id")


def _generate_cross_component_pairs(
    entries: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    ratio: Fraction,
    store: Store,
) -> DataFrame:
    """Generate pairs of sets from different components that pass the prefix and parity filters.

    At least one set in each pair is outside the key's largest component, so only those sets are
    joined to the rest. Sets with the same next-rarer shingle are paired on that key instead.
    """
    labelled = _with_component(entries, components, "id", "group")
    largest = F.max_by("group", F.struct("count", "group")).alias("main")
    component_sizes = labelled.groupBy("key", "group").count()
    key_stats = component_sizes.groupBy("key").agg(largest, F.count("*").alias("n"))
    unresolved = skew_join(labelled, key_stats.where("n > 1"), ["key"])
    candidates = store(skew_join(unresolved, sets.select("id", "parities"), ["id"]))
    columns = ("id", "size", "reach", "rarer", "group", "parities")
    outside_largest = candidates.where("group != main").selectExpr(
        "key", "salts", *(f"{column} AS other_{column}" for column in columns)
    )

    num, denom = ratio.as_integer_ratio()
    bit_diffs = (
        f"bit_count(parities[{n}] ^ other_parities[{n}])" for n in range(PARITY_WORDS)
    )
    pairs = salted_join(
        candidates.select("key", "salts", *columns), outside_largest, ["key"], "salts"
    ).where(
        f"group != other_group AND {_SIZE_FILTER} AND coalesce(rarer != other_rarer, true)"
        f" AND ({' + '.join(bit_diffs)}) * {denom + num}L <= (size + other_size) * {denom - num}L"
    )
    return pairs.selectExpr(
        "greatest(id, other_id) AS id", "least(id, other_id) AS other_id"
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Keep the materialized pairs whose exact Jaccard similarity is at least ``ratio``."""
    sets = sets.select("id", "shingles")
    left_sets = semi_join(sets, pairs.select("id"))
    right_sets = semi_join(
        sets.toDF("other_id", "other_shingles"), pairs.select("other_id")
    )
    joined = skew_join(skew_join(pairs, right_sets, ["other_id"]), left_sets, ["id"])
    num, denom = ratio.as_integer_ratio()
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    total_size = F.size("shingles").cast("long") + F.size("other_shingles")
    return joined.where(overlap * (num + denom) >= total_size * num).select(
        "id", "other_id"
    )


def _compute_components(links: DataFrame) -> DataFrame:
    return connected_components(links.toDF("a", "b")).toDF("id", "component")


def _with_component(
    rows: DataFrame, components: DataFrame, id_col: str, name: str
) -> DataFrame:
    """Add the component of ``id_col`` as column ``name``; unlinked sets default to their own id."""
    joined = skew_join(rows, components.toDF(id_col, name), [id_col], "left")
    return joined.withColumn(name, F.coalesce(name, id_col))
