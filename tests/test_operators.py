"""Test operators against brute-force results on random data with hot keys, ties and nulls."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.operators import (
    graphs,
    intervals,
    itemsets,
    joins,
    nearest,
    ranking,
    sequences,
)
from chartlake.operators.similarity import find_similar_text_pairs
from chartlake.operators.versions import latest_per_key
from tests.comparison import sort_tuples, sorted_rows


@pytest.fixture
def chance():
    return random.Random(3)


def test_latest_per_key_breaks_ties_by_greatest_value(spark):
    rows = [("a", "z", 1), ("a", None, 2), ("a", "", 2), (None, "x", 1), (None, "y", 1)]
    latest = latest_per_key(
        spark.createDataFrame(rows, "k string, v string, t int"), ["k"], ["t"]
    )
    assert sorted_rows(latest) == [("a", "", 2), (None, "y", 1)]
    assert sorted_rows(latest_per_key(latest, ["k"], ["t"])) == sorted_rows(latest)


@pytest.mark.parametrize("hours", [5, -5])
def test_flags_events_within_time_window(spark, chance, hours):
    keys = chance.choices(["hot", "hot", "a", "b", None], k=200)
    rows = [(key, chance.randint(-300, 300)) for key in keys]
    df = spark.createDataFrame(rows, "k string, hour int")
    events = df.withColumn("t", F.timestamp_seconds(df.hour * 3600))
    flagged = sequences.with_event_within(
        events, ["k"], "t", "t", timedelta(hours=hours), "found"
    )
    expected = [
        (
            key,
            hour,
            any(key and k == key and 0 < (h - hour) / hours <= 1 for k, h in rows),
        )
        for key, hour in rows
    ]
    assert sorted_rows(flagged.drop("t")) == sort_tuples(expected)


def test_preceding_aggregates_accumulate_across_buckets(spark, chance):
    rows = list(
        {
            (chance.choice(["hot", "hot", None]), chance.randrange(400))
            for _ in range(150)
        }
    )
    df = spark.createDataFrame(rows, "k string, n long")
    result = sequences.with_preceding_aggregates(
        df, ["k"], df.n, F.floor(df.n / 7), total=(F.sum, "n"), previous=(F.max, "n")
    )
    preceding = {
        (key, n): [m for k, m in rows if k == key and m < n] for key, n in rows
    }
    expected = [
        (*row, sum(values), max(values)) if values else (*row, None, None)
        for row, values in preceding.items()
    ]
    assert sorted_rows(result) == sort_tuples(expected)


def test_merges_intervals_within_max_gap(spark):
    def day(offset: int) -> date:
        return date(2024, 1, 1) + timedelta(offset)

    spans = [(0, 9), (2, 3), (2, 3), (13, 13), (18, 20), (21, 21)]
    rows = [("k", day(first), day(last)) for first, last in spans]
    df = spark.createDataFrame(rows, "k string, first_day date, last_day date")
    merged = intervals.merge_intervals(df, ["k"], max_gap_days=3)
    assert sorted_rows(merged) == [
        ("k", day(0), day(13), 4, 11),
        ("k", day(18), day(21), 2, 4),
    ]


def test_exact_percentiles(spark, chance):
    values = [
        chance.choice([0.0, 5.0, chance.uniform(-1e5, 1e6), chance.random()])
        for _ in range(333)
    ]
    df = spark.createDataFrame(
        [(None, value) for value in values], "k string, v double"
    )
    percentiles = {"low": 1, "mid": 50, "top": 90}
    (row,) = ranking.compute_exact_distribution(df, ["k"], "v", percentiles).collect()
    expected = [
        sorted(values)[math.ceil(333 * percent / 100) - 1] for percent in (1, 50, 90)
    ]
    assert [row.low, row.mid, row.top] == expected
    assert row["mean"] == pytest.approx(np.mean(values))


@pytest.mark.parametrize("min_count", [1, 3, 70])
def test_frequent_itemsets_match_brute_force_with_large_baskets(
    spark, chance, min_count
):
    baskets = [
        sorted(set(chance.choices(range(6), k=chance.randint(1, 9))))
        for _ in range(200)
    ]
    baskets += [sorted(chance.sample(range(16), 13)) for _ in range(4)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(rows, "basket int, item int")
    for size, itemsets_df in enumerate(
        itemsets.find_frequent_itemsets(df, min_count, 3), 1
    ):
        counts = Counter(
            items for basket in baskets for items in combinations(basket, size)
        )
        expected = [
            (*items, count) for items, count in counts.items() if count >= min_count
        ]
        assert sorted_rows(itemsets_df) == sort_tuples(expected)


def test_salted_basket_counts_each_pair_once(spark):
    left = spark.range(900).selectExpr("if(id < 800, 0, id) AS basket", "id AS a")
    right = spark.range(900).selectExpr("if(id < 10, 0, id) AS basket", "id AS b")
    pairs = itemsets.count_cooccurrences(left, right, "basket")
    assert pairs.groupBy("basket_count").count().collect() == [(1, 800 * 10 + 100)]


def test_broadcasts_only_within_size_limit(spark):
    df = spark.range(100)
    assert joins.broadcast_if_small(df, max_bytes=100) is df
    assert joins.broadcast_if_small(df, max_bytes=10_000) is not df


def test_connected_components_of_chain_star_and_cycle(spark, chance):
    chain = chance.sample(range(100), 100)
    edges = list(zip(chain, chain[1:])) + [(400, leaf) for leaf in range(200, 400)]
    edges += [(500, 501), (501, 502), (502, 500), (502, 501), (600, 600)]
    actual = graphs.connected_components(spark.createDataFrame(edges, "a int, b int"))
    components = (range(100), range(200, 401), range(500, 503))
    expected = [(node, nodes[0]) for nodes in components for node in nodes[1:]]
    assert sorted_rows(actual) == sort_tuples(expected)


def test_page_rank_matches_power_iteration(spark, chance):
    weights = np.array(
        [[chance.choice([0, 0, 1, 5]) for _ in range(9)] for _ in range(9)]
    )
    weights[6:], weights[:, 8] = 0, 0
    edges = [(int(a), int(b), int(weights[a, b])) for a, b in zip(*weights.nonzero())]
    ranks = graphs.page_rank(
        spark.range(9).toDF("node"),
        spark.createDataFrame(edges, "source long, target long, weight long"),
        iterations=7,
    )
    transitions = np.array(
        [row / row.sum() if row.any() else np.full(9, 1 / 9) for row in weights]
    )
    scores = np.full(9, 1 / 9)
    for _ in range(7):
        scores = 0.15 / 9 + 0.85 * scores @ transitions
    expected = np.array([range(9), weights.sum(axis=0), weights.sum(axis=1), scores]).T
    np.testing.assert_allclose(sorted_rows(ranks), expected, rtol=1e-12)


def test_nearest_site_handles_dense_clusters_poles_and_antimeridian(spark, chance):
    clusters = [(40, -44, 1e-2), (40.3, -44, 1e-6), (89.5, 0, 0.5)]
    clusters += [(0, 179.9, 0.1), (0, -179.9, 0.1)]

    def make_points(count: int, areas: list[tuple]) -> list[tuple]:
        return [
            (
                n,
                *(
                    Decimal(f"{coord + chance.uniform(-spread, spread):.9f}")
                    for coord in (lat, lon)
                ),
            )
            for n, (lat, lon, spread) in enumerate(chance.choices(areas, k=count))
        ]

    def haversine_km(a: tuple, b: tuple) -> float:
        sin_half_dlat, sin_half_dlon = (
            math.sin(math.radians(b[n] - a[n]) / 2) for n in (1, 2)
        )
        cos_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
        return (
            2
            * 6371
            * math.asin(math.sqrt(sin_half_dlat**2 + cos_product * sin_half_dlon**2))
        )

    sites, points = make_points(1500, clusters[:-1]), make_points(
        400, [*clusters, (0, 90, 90)]
    )
    sites += [(-site_id, lat, lon) for site_id, lat, lon in sites[1:200]]
    schema_suffix = "int, lat decimal(38,9), lon decimal(38,9)"
    actual = nearest.find_nearest_site(
        spark.createDataFrame(points, f"point {schema_suffix}"),
        spark.createDataFrame(sites, f"site {schema_suffix}"),
    )
    expected = [
        min((round(haversine_km(point, s), 9), s[0]) for s in sites) for point in points
    ]
    assert [row.site for row in sorted(actual.collect())] == [
        site for _, site in expected
    ]


def test_finds_all_text_pairs_within_edit_distance(spark, chance):
    def levenshtein(a: str, b: str) -> int:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            prev_row, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(
                    min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y))
                )
        return row[-1]

    alphabet, texts = "abcé\U0001f3e5", set()
    for length in [*range(1, 14), 23, 40]:
        original = "".join(chance.choices(alphabet, k=length))
        for _ in range(16):
            edited = original
            for _ in range(chance.randint(0, 3)):
                pos = chance.randint(0, len(edited))
                new_char = chance.choice([*alphabet, "", ""])
                edited = edited[:pos] + new_char + edited[pos + chance.randint(0, 1) :]
            texts.add(edited)
    df = spark.createDataFrame(
        [(1, text) for text in texts] * 2, "block int, text string"
    )
    pairs = find_similar_text_pairs(df, "block", "text").collect()
    actual = [(*sorted([pair.text_a, pair.text_b]), pair.distance) for pair in pairs]
    all_pairs = ((a, b, levenshtein(a, b)) for a in texts for b in texts if a <= b)
    assert sorted(actual) == sorted(pair for pair in all_pairs if pair[2] <= 2)
