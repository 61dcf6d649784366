"""Tests comparing DataFrame operators with brute-force references, under both small- and large-data strategies."""

import itertools
import random
from collections import Counter

import pytest
from pyspark.sql.functions import expr, lit, spark_partition_id

from tallyback.operators import checks, columns
from tallyback.operators.graph import connected_components, find_roots
from tallyback.operators.joins import lookup_join, null_safe_filter_join
from tallyback.operators.rows import keep_first
from tallyback.operators.similarity import build_single_edit_edges
from tests import brute_force
from tests.support import collect_multiset, make_df, plan_of, collect_rows


def test_column_names_are_normalized_and_collisions_raise(spark):
    df = spark.range(1).selectExpr("1 AS `Net Amount`", "2 AS `a.B`")
    assert columns.normalize_columns(df).columns == ["net_amount", "a.b"]
    with pytest.raises(ValueError, match="net_amount"):
        columns.normalize_columns(df.withColumn("NetAmount", lit(3)))


def test_alias_is_used_only_if_canonical_column_is_missing(spark):
    aliases = {"total": ("first", "second"), "name": ("label",)}
    df = make_df(spark, "second int, first int, label int, name int", [])
    assert columns.resolve_aliases(df, aliases).columns == [
        "second",
        "total",
        "label",
        "name",
    ]


def test_missing_columns_are_added_with_defaults(spark):
    types = {"id": "bigint", "a": "string", "b": "int"}
    defaults = {"id": 9, "a": "x"}
    assert collect_rows(columns.ensure_columns(spark.range(1), types, defaults)) == [
        (0, "x", None)
    ]


def test_compute_once_prevents_reevaluation_in_filters(spark):
    hashed_df = columns.compute_once(spark.range(9), {"id": expr("md5(string(id))")})
    assert plan_of(hashed_df.filter("id > 'a' AND id < 'c'")).count("md5") == 1


def test_keep_first_preserves_whole_rows_and_deduplicates_null_keys(spark):
    df = make_df(
        spark,
        "n int, id int, name string",
        [(2, 1, "b"), (1, 1, None), (4, None, "d"), (3, None, "c")],
    )
    assert collect_multiset(keep_first(df.repartition(3), ["id"], "n")) == Counter(
        [(1, 1, None), (3, None, "c")]
    )


def test_null_safe_filter_join_treats_nulls_as_equal(spark):
    left_df = make_df(spark, "a int, b int", [(1, None), (None, None), (1, 2)])
    right_df = make_df(spark, "a int, b int", [(1, None), (1, None)])
    assert collect_rows(null_safe_filter_join(left_df, right_df, "ab", "semi")) == [
        (1, None)
    ]
    assert collect_multiset(
        null_safe_filter_join(left_df, right_df, "ab", "anti")
    ) == Counter([(None, None), (1, 2)])


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_standard_join(either_spark, how):
    fact_df = either_spark.range(0, 900, 1, 6).selectExpr(
        "id", "int(CASE WHEN id % 3 = 0 THEN 1 WHEN id % 7 > 0 THEN id % 50 END) AS key"
    )
    dim_df = make_df(
        either_spark,
        "key bigint, tag int",
        [(key, 0) for key in range(40)] + [(1, 1), (None, 2)],
    )
    assert collect_multiset(
        lookup_join(fact_df, dim_df, ["key"], how)
    ) == collect_multiset(fact_df.join(dim_df, "key", how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_join_distributes_hot_key_across_partitions(large_spark, hot_key):
    fact_df = large_spark.range(0, 60_000, 1, 32).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    dim_df = large_spark.range(60_000).selectExpr("id AS key", "id AS tag")
    joined_df = lookup_join(fact_df, dim_df, ["key"]).select(
        spark_partition_id(), "tag"
    )
    partition_sizes = Counter(partition for partition, _ in collect_rows(joined_df))
    assert sum(partition_sizes.values()) == 60_000
    assert max(partition_sizes.values()) < 18_000


def test_find_roots_handles_long_chains_and_cycles(either_spark):
    parents = {node: node - 1 for node in range(1, 70)} | {
        100: None,
        101: 101,
        102: 101,
    }
    parents |= {200: 201, 201: 200, 202: 200, 300: 301, 301: 302, 302: 300}
    parents |= dict.fromkeys(range(400, 500), 5)
    roots_df = find_roots(
        make_df(either_spark, "node bigint, parent bigint", parents.items())
    )
    assert collect_multiset(roots_df) == Counter(
        (node, *brute_force.root_and_depth(parents, node)) for node in parents
    )


def test_connected_components_handles_shuffled_chain_star_and_pair(either_spark):
    chain = random.Random(4).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((999, leaf) for leaf in range(200, 260)),
        (500, 501),
        (501, 500),
    ]
    components_df = connected_components(
        make_df(either_spark, "a bigint, b bigint", edges)
    )
    assert collect_multiset(components_df) == Counter(
        brute_force.components(edges).items()
    )


def test_single_edit_edges_yield_same_components_as_pairwise_comparison(either_spark):
    rng = random.Random(5)
    texts = ["".join(rng.choices("abé😀: ", k=rng.randint(1, 7))) for _ in range(400)]
    long_text = "".join(rng.choices("abcdef", k=3000))
    texts += [
        long_text,
        "x" + long_text,
        long_text[:1500] + long_text[1501:],
        long_text[:-1] + "x",
        "yy" + long_text[2:],
        "uv",
        "vu",
    ]
    texts += [
        long_text[:99],
        *(long_text[:pos] + "#" + long_text[pos + pos % 2 : 99] for pos in range(100)),
    ]
    rows = [
        (node, "x" if node >= 400 else rng.choice("xy"), text)
        for node, text in enumerate(texts)
    ]
    matching_pairs = [
        (left[0], right[0])
        for left, right in itertools.combinations(rows, 2)
        if left[1] == right[1] and brute_force.within_one_edit(left[2], right[2])
    ]
    edges = collect_rows(
        build_single_edit_edges(
            make_df(either_spark, "node bigint, block string, text string", rows)
        )
    )
    assert {tuple(sorted(edge)) for edge in edges} <= set(matching_pairs)
    assert brute_force.components(edges) == brute_force.components(matching_pairs)


def test_edge_count_is_linear_for_near_duplicate_names(spark):
    rows = [(node, "x", f"shop {chr(0x4E00 + node // 2)}") for node in range(2000)]
    assert (
        build_single_edit_edges(
            make_df(spark, "node bigint, block string, text string", rows)
        ).count()
        < 3 * 2000
    )


def test_checks_return_violations(spark):
    df = make_df(
        spark,
        "id int, tag string",
        [(1, ""), (1, None), (1, None), (None, "a"), (None, "b"), (2, "a")],
    )
    assert checks.check_not_null(df, "id").count() == 2
    assert collect_rows(checks.check_unique(df, "id")) == [(1, 3)]
    assert collect_rows(checks.check_unique_combination(df, ["id", "tag"])) == [
        (1, None, 2)
    ]
    parent_df = make_df(spark, "key string", [("2",), ("2",), (None,)])
    assert collect_rows(checks.check_relationship(df, "id", parent_df, "key")) == [
        (1, 3)
    ]


@pytest.mark.parametrize(
    ("flags", "violations"), [([], 0), ([False, False], 1), ([False, True], 0)]
)
def test_check_any_flagged_fails_when_nonempty_input_has_no_flagged_rows(
    spark, flags, violations
):
    df = make_df(spark, "flag boolean", [(flag,) for flag in flags])
    assert checks.check_any_flagged(df, "flag").count() == violations
