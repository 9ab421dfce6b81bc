"""Tests for generic operators against plain Python references, covering both the regular and skew-handling paths."""

import random
from collections import defaultdict
from itertools import product
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, spark_partition_id

from outfall.operators.edit_distance import find_similar_pairs
from outfall.operators.graph import connected_components, nearest_sources
from outfall.operators.joins import (
    BROADCAST_KEYS_SETTING,
    filter_by_keys,
    salted_join,
    splittable_join,
    tiled_join,
)
from outfall.operators.latest import latest_per_key
from outfall.operators.lists import concat_distinct_sorted
from outfall.operators.ordering import apply_window_plan, with_row_number, top_n_per_key
from outfall.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    MAX_NAMED_KEYS,
    apply_with_skew_split,
)
from outfall.operators.trigram_similarity import similar_pairs
from outfall.session import overriding
from outfall.sources.scratch import Scratch
from tests import brute_force
from tests.support import to_multiset, get_final_plan

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
NO_COALESCE = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def scratch(spark):
    with Scratch(spark) as scratch_dir:
        yield scratch_dir


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which key 0 has half of the rows."""
    return spark.range(0, 40_000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_skewed_key_is_split_between_two_aggregations(spark, lopsided):
    aqe_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    min_df = lopsided.groupBy("key").agg(F.min("value").alias("lowest"))
    count_above_min = expr("count_if(value > lowest)")
    with overriding(spark, NO_BROADCAST | aqe_settings):
        assert "skew=true" in get_final_plan(
            splittable_join(lopsided, min_df, ["key"])
            .groupBy("key")
            .agg(count_above_min)
        )


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="same type"):
        splittable_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"]
        )


def test_salted_join_distributes_skewed_key_and_preserves_rows(spark, lopsided):
    lookup_df = spark.range(100).selectExpr("id AS key", "-id AS found")
    with overriding(
        spark, NO_BROADCAST | NO_COALESCE | {SKEW_THRESHOLD_SETTING: "1000"}
    ):
        joined_df = salted_join(lopsided, lookup_df, ["key"], "left")
        assert largest_partition_share(joined_df) < 0.2
        assert to_multiset(joined_df) == to_multiset(
            lopsided.join(lookup_df, "key", "left")
        )


def test_salts_all_skewed_keys_when_max_named_keys_is_exceeded(spark):
    df = spark.range(0, 40_000, 1, 8).selectExpr("id % 100 AS key", "id")
    with overriding(
        spark, NO_BROADCAST | NO_COALESCE | {SKEW_THRESHOLD_SETTING: "100"}
    ):
        joined_df = salted_join(df, spark.range(100).toDF("key"), ["key"]).withColumn(
            "task", spark_partition_id()
        )
        key_stats = (
            joined_df.groupBy("key").agg(count("*"), count_distinct("task")).collect()
        )
    assert len(key_stats) == 100 > MAX_NAMED_KEYS
    assert all(
        row_count == 400 and partition_count > 3
        for _, row_count, partition_count in key_stats
    )


@pytest.mark.parametrize(
    ("broadcast_keys", "is_broadcast"), [("2", True), ("1", False)]
)
def test_key_filter_respects_broadcast_limit_and_distributes_duplicates(
    spark, broadcast_keys, is_broadcast
):
    # The skewed timestamp falls in the daylight saving gap of the session time zone.
    timestamp_expr = "TIMESTAMP_NTZ '2024-03-10 02:30:00' + make_dt_interval(int(if(id % 2 = 0, 0, id))) AS key"
    df = spark.range(0, 6400, 1, 64).selectExpr(timestamp_expr)
    keys_df = spark.range(2).selectExpr(timestamp_expr)
    limits = {BROADCAST_KEYS_SETTING: broadcast_keys, SKEW_THRESHOLD_SETTING: "100"}
    with overriding(spark, NO_BROADCAST | NO_COALESCE | limits):
        filtered_df = filter_by_keys(df, keys_df, ["key"])
        assert ("Broadcast" in get_final_plan(filtered_df)) == is_broadcast
        assert largest_partition_share(filtered_df) < 0.3
        assert (
            filtered_df.count(),
            filter_by_keys(df, keys_df, ["key"], keep=False).count(),
        ) == (3201, 3199)


def test_tiled_join_distributes_skewed_key_pairs(spark):
    left_df = spark.range(200).selectExpr(
        "if(id < 190, 0, nullif(id, 199)) AS key", "id AS l"
    )
    right_df = spark.range(100).selectExpr(
        "if(id < 98, 0, nullif(id + 92, 191)) AS key", "id AS r"
    )
    joined_df = tiled_join(
        left_df, right_df, ["key"], keep_unmatched=True, tile_rows=10
    )
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", "left"))
    assert largest_partition_share(joined_df) < 0.25


@pytest.mark.parametrize(
    ("crowded_rows", "crowded_share"), [("100000", 0), ("50", 0.5), ("2", 1)]
)
def test_skew_split_routes_each_row_to_exactly_one_path(
    spark, crowded_rows, crowded_share
):
    row_count = MAX_NAMED_KEYS * 20
    df = spark.range(row_count).selectExpr("if(id % 2 = 0, NULL, id div 10) AS key")
    with overriding(spark, {SKEW_THRESHOLD_SETTING: crowded_rows}):
        routed_df = apply_with_skew_split(
            df,
            ["key"],
            lambda subset_df: subset_df.selectExpr("0 AS way"),
            lambda subset_df: subset_df.selectExpr("1 AS way"),
        )
    assert to_multiset(routed_df.selectExpr("count(*)", "avg(way)")) == to_multiset(
        [(row_count, crowded_share)]
    )


def test_latest_keeps_ties_and_duplicates_but_drops_null_keys_and_timestamps(spark):
    rows = [
        (1, 1, "a"),
        (1, 2, "b"),
        (1, 2, "b"),
        (1, 2, None),
        (1, None, "c"),
        (2, None, "d"),
        (None, 5, "e"),
    ]
    latest_df = latest_per_key(
        spark.createDataFrame(rows, "key int, at int, value string"), ["key"], "at"
    )
    assert to_multiset(latest_df) == to_multiset(rows[1:4])


def test_concat_sorts_by_code_point_across_chunks(spark):
    values = ["AB", "AB C", "AB!", "AB, A", "A", "", "É", "Z", "ABCD", "ABC", "AB"]
    df = spark.createDataFrame(
        [*((1, value) for value in values), (1, None), (2, None)],
        "key int, value string",
    )
    assert to_multiset(
        concat_distinct_sorted(df, ["key"], "value", "list")
    ) == to_multiset([(1, ", ".join(sorted(set(values)))), (2, None)])


def test_row_numbers_are_consecutive_across_partitions(spark):
    with overriding(spark, NO_COALESCE):
        numbered_df = with_row_number(
            spark.range(1000).selectExpr("id * 7 % 1000 AS value"), ["value"], "line"
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered_df.collect()] == [
        (value + 1, value) for value in range(1000)
    ]


def test_top_n_ties_share_rank_and_leave_gaps(spark):
    df = spark.createDataFrame(
        [(1, value) for value in (9, 8, 8, 8, 7, None)] + [(2, 1)], "key int, value int"
    )
    assert to_multiset(top_n_per_key(df, ["key"], "value", 3)) == to_multiset(
        [(1, 9, 1), *[(1, 8, 2)] * 3, (2, 1, 1)]
    )


@pytest.mark.parametrize("crowded_rows", ["50", "1000000"])
def test_window_plan_computes_lag_lead_and_row_number_per_key(spark, crowded_rows):
    rows = [(0 if at % 4 else at % 7, at, at % 3 or None) for at in range(300)]

    def apply_window_functions(df, window):
        filtered_df = df.filter("at NOT BETWEEN 100 AND 200")
        return window.position(
            window.following(
                window.previous(filtered_df, "value", "before"), "value", "after"
            ),
            "place",
        )

    expected = []
    for key in range(7):
        key_rows = [row for row in rows if row[0] == key and not 100 <= row[1] <= 200]
        values = [None, *(value for *_, value in key_rows), None]
        expected += [
            (*row, values[row_number - 1], values[row_number + 1], row_number)
            for row_number, row in enumerate(key_rows, 1)
        ]
    with overriding(spark, NO_COALESCE | {SKEW_THRESHOLD_SETTING: crowded_rows}):
        result_df = apply_window_plan(
            spark.createDataFrame(rows, "key int, at int, value int"),
            ["key"],
            ["at"],
            apply_window_functions,
        )
        assert to_multiset(result_df) == to_multiset(expected)


@pytest.mark.parametrize(
    "texts",
    [
        {
            "".join(letters)
            for length in range(6)
            for letters in product("a🌲", repeat=length)
        },
        {f"APT {unit}" for unit in range(0, 1500, 7)},
        {
            "x" * 150 + "abc" + "y" * 150,
            "x" * 149 + "abc" + "y" * 151,
            "x" * 150 + "cab" + "y" * 148,
            "z" * 303,
        },
        {f"{'1' * 20}{unit}{'1' * 20}" for unit in ["", *range(0, 1200, 11)]},
    ],
    ids=["short", "crowded", "long", "same ends"],
)
@pytest.mark.parametrize("small_bucket", [1, 1000])
def test_edit_distance_pairs_match_brute_force(spark, scratch, texts, small_bucket):
    df = spark.createDataFrame(
        [(1, text) for text in texts] + [(2, min(texts))], "zone int, name string"
    )
    pairs_df = find_similar_pairs(
        scratch.save(df), ["zone"], "name", scratch, small_bucket
    )
    assert to_multiset(pairs_df.select("name_a", "name_b", "distance")) == to_multiset(
        brute_force.find_edit_distance_pairs(texts)
    )


def test_splitting_skewed_buckets_preserves_similar_pairs(spark, scratch):
    pick = random.Random(1).choice
    texts = {
        f"{pick('ABC')}{pick('AEI')}{pick('LMN')}{pick(['', 'O', 'TON'])} BOULEVARD"
        for _ in range(150)
    } | {"AB"}
    df = scratch.save(spark.createDataFrame([(text,) for text in texts], "name string"))
    unsplit_pairs, split_pairs = (
        to_multiset(similar_pairs(df, "name", 0.7, scratch, crowded_bucket=limit))
        for limit in (1000, 3)
    )
    expected = to_multiset(
        (*pair, score)
        for pair, score in brute_force.find_trigram_similar_pairs(texts, 0.7).items()
    )
    assert unsplit_pairs == split_pairs <= expected
    assert len(split_pairs) >= 0.95 * len(expected)


@pytest.fixture
def graph():
    """Return block-partitioned edges and adjacency for a long chain of shuffled ids, a large star and random edges."""
    rng = random.Random(2)
    chain = rng.sample(range(400), 400)
    edges = [(a, b, index // 150) for index, (a, b) in enumerate(zip(chain, chain[1:]))]
    edges += [(1000, leaf, leaf % 5) for leaf in range(1000, 1200)]
    edges += [
        (2000 + rng.randrange(300), 2000 + rng.randrange(300), n % 2)
        for n in range(120)
    ]
    return edges, brute_force.build_adjacency(edge[:2] for edge in edges)


def test_connected_components_across_partitions(spark, scratch, graph):
    edges, neighbours = graph
    nodes_by_component = defaultdict(set)
    with overriding(spark, NO_COALESCE):
        labels = connected_components(
            spark.createDataFrame(edges, "a long, b long, block int"), scratch
        ).collect()
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert len(labels) == len(neighbours)
    assert set(map(frozenset, nodes_by_component.values())) == set(
        brute_force.find_connected_components(list(neighbours), neighbours)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_chain_with_one_block_per_edge_converges_in_few_iterations(
    spark, scratch, monkeypatch
):
    save_spy = Mock(wraps=scratch.save)
    monkeypatch.setattr(scratch, "save", save_spy)
    edges_df = spark.range(2000).selectExpr(
        "id AS a", "id + 1 AS b", "nullif(id, 2) AS block"
    )
    with overriding(spark, NO_COALESCE):
        nearest_df = nearest_sources(
            edges_df, spark.sql("SELECT 0L AS node, 'start' AS source"), scratch
        )
    assert to_multiset(nearest_df) == to_multiset(
        (node, node, "start") for node in range(2001)
    )
    assert save_spy.call_count < 50


def test_nearest_sources_across_partitions(spark, scratch, graph):
    edges, neighbours = graph
    sources = {
        edges[0][0]: "b",
        edges[20][0]: "a",
        1001: "d",
        1002: "c",
        edges[-1][0]: "e",
        9999: "alone",
    }
    candidates_by_node = defaultdict(list)
    for start, source in sources.items():
        for node, distance in brute_force.shortest_path_lengths(
            start, neighbours
        ).items():
            candidates_by_node[node].append((distance, source))
    with overriding(spark, NO_COALESCE):
        nearest_df = nearest_sources(
            spark.createDataFrame(edges, "a long, b long, block int"),
            spark.createDataFrame(list(sources.items()), "node long, source string"),
            scratch,
        )
    assert to_multiset(nearest_df) == to_multiset(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )
