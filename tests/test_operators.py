"""Compare the generic operators with simple, single-task implementations on skewed input."""

import random
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc_nulls_last, row_number, spark_partition_id

from canvass.operators import numbering, similarity, skew
from canvass.operators.graphs import connected_components, find_roots
from canvass.operators.grouping import filter_keys_by_membership, top_n_per_key
from canvass.operators.skew import detect_skewed_keys, pair_join, salted_join
from canvass.sources.stores import create_small_dataframe
from tests.support.compare import assert_same_rows, to_sorted_tuples
from tests.support.edits import edit_distance
from tests.support.folders import settings
from tests.support.plans import get_executed_plan

pytestmark = pytest.mark.usefixtures("strained")

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def skewed(spark):
    """Key 0 and the null key each hold a third of the rows; some values are null."""
    return spark.range(3_000, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key",
        "id * id - 9000 AS position",
        "IF(id % 700 < 400, NULL, id % 11) AS value",
    )


def max_partition_fraction(df, partition_col):
    sizes = [
        size
        for _, size in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(400).selectExpr("id % 399 AS key", "id AS label")
    salted_df = salted_join(
        skewed, lookup_df, ["key"], detect_skewed_keys(skewed, ["key"]), how
    )
    assert_same_rows(salted_df, skewed.join(lookup_df, "key", how))
    assert max_partition_fraction(salted_df, spark_partition_id()) < 0.25


def test_salted_join_keeps_all_matches_when_key_types_differ(spark, skewed):
    lookup_df = spark.range(400).selectExpr("int(id) AS key")
    salted_df = salted_join(
        skewed, lookup_df, ["key"], detect_skewed_keys(skewed, ["key"])
    )
    assert_same_rows(salted_df, skewed.filter("key < 400"))


@pytest.mark.parametrize(("limit", "broadcast"), [(5, True), (4, False)])
def test_lookup_is_broadcast_only_within_row_limit(
    spark, skewed, monkeypatch, limit, broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", limit)
    joined_df = skew.lookup_join(skewed, spark.range(5).toDF("key"), ["key"])
    assert_same_rows(joined_df, skewed.filter("key < 5"))
    assert ("BroadcastExchange" in get_executed_plan(joined_df)) == broadcast


def test_uniform_keys_are_not_detected_as_skewed(skewed):
    assert detect_skewed_keys(skewed, ["position"]) is None


def test_top_n_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_executed_plan(
        top_n_per_key(skewed, ["key"], ["position"], 3)
    )


def test_membership_filter_returns_intersection_minus_union(spark):
    keys = [[1, 1, 2, 3, 4, None], [1, 2, 3, 5, None], [2], [3, 6]]
    dfs = [create_small_dataframe(spark, zip(values), "key int") for values in keys]
    assert to_sorted_tuples(
        filter_keys_by_membership("key", all_of=dfs[:2], none_of=dfs[2:])
    ) == [(1,)]


def test_row_numbers_follow_sort_order_and_ties_span_partitions(spark, skewed):
    keys_df = skewed.select("key")
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = numbering.with_row_number(
            keys_df, [desc_nulls_last("key")], "number", start=10
        )
    values = [key for (key,) in to_sorted_tuples(keys_df)]
    sorted_keys = sorted(values, key=lambda key: 1 if key is None else -key)
    assert_same_rows(numbered_df, enumerate(sorted_keys, start=10))
    assert max_partition_fraction(numbered_df, spark_partition_id()) < 0.25


def test_shallow_and_deep_pagination_has_no_gaps_or_overlaps(skewed, monkeypatch):
    monkeypatch.setattr(numbering, "SHALLOW_PAGE_ROWS", 1_500)
    spans = [(0, 0), (0, 700), (700, 700), (1_400, 700), (2_100, None), (5_000, 10)]
    paged_rows = [
        row
        for span in spans
        for row in to_sorted_tuples(numbering.page(skewed, ["position"], *span))
    ]
    assert_same_rows(
        paged_rows, skewed.select(row_number().over(Window.orderBy("position")), "*")
    )


def test_find_roots_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 301)]
    cycles = [(-1, -2), (-2, -3), (-3, -1), (-4, -1), (-10, -11), (-11, -10)]
    roots_df = find_roots(
        create_small_dataframe(spark, chain + cycles, "node bigint, parent bigint")
    )
    expected = [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]
    assert_same_rows(roots_df, expected)


def test_connected_components_match_disjoint_set_reference(spark):
    rng = random.Random(2)
    path = rng.sample(range(1_000, 1_100), 100)
    edges = [
        *zip(path, path[1:]),
        (7, 7),
        *((2_050, spoke) for spoke in range(2_000, 2_100)),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(create_small_dataframe(spark, edges, "a int, b int")),
        expected,
    )


def test_fuzzy_pairs_match_brute_force_comparison(spark, monkeypatch):
    """Cover large and small blocks, with texts around the length at which signatures change."""
    monkeypatch.setattr(similarity, "LONG_TEXT", 12)
    rng = random.Random(4)

    def mutate(text):
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", "a", "é", "📣"])
                + text[pos + rng.randrange(2) :]
            )
        return text

    base_texts = [
        "".join(rng.choices("abcé📣", k=length))
        for length in (1, 7, 11, 12, 13, 14, 25)
    ]
    blocks = {
        "large": {mutate(base_text) for base_text in base_texts for _ in range(30)},
        "small": {mutate(base_texts[1]) for _ in range(20)},
    }
    expected = [
        (block, a, b, distance)
        for block, texts in blocks.items()
        for a, b in combinations(sorted(texts), 2)
        if (distance := edit_distance(a, b)) <= 2
    ]
    rows = [
        (block, text)
        for block, texts in blocks.items()
        for text in [*texts, *texts, None]
    ]
    texts = create_small_dataframe(spark, rows, "block string, word string")
    assert_same_rows(similarity.find_fuzzy_pairs(texts, ["block"], "word"), expected)


def test_pair_join_distributes_skewed_key_across_tasks(spark, strained):
    left_df = spark.range(1_000).selectExpr("IF(id < 60, 0, id) AS key", "id AS a")
    right_df = spark.range(1_000).selectExpr("IF(id < 90, 0, id) AS key", "id AS b")
    pairs_df = pair_join(left_df, right_df, ["key"])
    assert_same_rows(pairs_df, left_df.join(right_df, "key"))
    per_task = (
        pairs_df.filter("key = 0")
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
    )
    assert max(count for _, count in per_task.count().collect()) < 60 * 90 / 3
