import re

import pytest
from pyspark.sql import functions as F

from rollbook.operators.lookup import (
    Broadcast,
    FilteredShuffle,
    Lookup,
    choose_join_strategies,
    join_lookups,
    join_lookups_with_aqe,
)
from rollbook.operators.sizing import min_heap_bytes
from rollbook.sources.scratch import materialize
from tests.support import collect_multiset, get_executed_plan


def make_skewed_df(spark, hot_key="7", size=6_000):
    """Build a DataFrame in which a third of the rows are identical and have the join key ``hot_key``."""
    df = spark.range(size, numPartitions=24)
    return df.selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 500) AS key", "if(id % 3 = 0, 0, id) AS value"
    )


def make_aggregated_df(spark):
    return (
        spark.range(800)
        .groupBy(F.expr("id % 400 AS key"))
        .agg(F.expr("max(id) AS label"))
    )


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("condition", [None, "value < label"])
def test_salted_lookup_matches_plain_join(shuffling, how, condition):
    df = (
        make_skewed_df(shuffling, size=900)
        .union(make_skewed_df(shuffling, "NULL", size=900))
        .coalesce(6)
    )
    lookup_df = make_aggregated_df(shuffling)
    join_condition = F.expr(f"key = other AND {condition or 'true'}")
    expected_df = df.join(lookup_df.toDF("other", "label"), join_condition, how).drop(
        "other"
    )
    assert collect_multiset(
        join_lookups(df, Lookup(lookup_df, "key", how, condition))
    ) == collect_multiset(expected_df)


def test_hot_key_matches_across_integer_types(shuffling):
    df = make_skewed_df(shuffling).selectExpr("int(key) AS key")
    assert (
        join_lookups(df, Lookup(shuffling.range(500).toDF("key"), "key")).count()
        == 6_000
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_salting_spreads_identical_hot_key_rows_across_partitions(shuffling, hot):
    shuffling.conf.set("spark.sql.shuffle.partitions", "8")
    df = make_skewed_df(shuffling, hot)
    lookup = Lookup(make_aggregated_df(shuffling), "key", "left")
    assert (
        largest_partition_share(
            join_lookups_with_aqe(df, lookup).filter("label IS DISTINCT FROM -1")
        )
        > 1 / 3
    )
    assert largest_partition_share(join_lookups(df, lookup)) < 1 / 4


def test_lookup_is_broadcast_only_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    df = make_skewed_df(session, size=30_000)
    small_df, large_df = (
        materialize(session.range(size).toDF("key"), "table") for size in (10, 100_000)
    )
    assert "BroadcastHashJoin" in get_executed_plan(
        join_lookups(df, Lookup(small_df, "key", "left_semi"))
    )
    assert "Broadcast" not in get_executed_plan(
        join_lookups(df, Lookup(large_df, "key", "left_semi"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("condition", [None, "label > 20"])
def test_small_input_filters_large_lookup_before_shuffle(spark, how, condition):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    df = session.sql("SELECT explode(array(7L, 7L, 12L, -1L, NULL)) AS key")
    lookup = Lookup(
        session.range(5_000).selectExpr("id AS key", "2 * id AS label"),
        "key",
        how,
        condition,
    )
    assert isinstance(
        choose_join_strategies(df, {"key": lookup.table})["key"], FilteredShuffle
    )
    assert collect_multiset(join_lookups(df, lookup)) == collect_multiset(
        join_lookups_with_aqe(df, lookup)
    )


def test_aqe_skew_join_applies_to_materialized_tables(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "50k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "50k")
    range_df = session.range(100_000, numPartitions=8)
    skewed_df = range_df.selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS value"
    )
    df = materialize(skewed_df, "rows")
    lookup_df = materialize(make_aggregated_df(session), "table")
    assert "skew=true" in get_executed_plan(
        join_lookups_with_aqe(df, Lookup(lookup_df, "key"))
    )


@pytest.fixture
def limited(spark):
    """Return a session whose broadcast threshold fits only about 100 bigint values."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    session.conf.set("spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", "0")
    return session


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_much_smaller_lookup_uses_shuffled_hash_join_without_sort(limited, how):
    df = make_skewed_df(limited)
    lookup = Lookup(limited.range(300).toDF("key"), "key", how)
    joined_df = join_lookups(df, lookup)
    assert (
        "ShuffledHashJoin" in (plan := get_executed_plan(joined_df))
        and "Sort" not in plan
    )
    assert collect_multiset(joined_df) == collect_multiset(
        join_lookups_with_aqe(df, lookup)
    )


def test_lookup_with_large_partitions_uses_sort_merge_join(limited):
    joined_df = join_lookups(
        make_skewed_df(limited),
        Lookup(limited.range(1_000).toDF("key"), "key", "left_anti"),
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)


def test_broadcast_lookup_is_joined_after_shuffle(limited):
    small_lookup = Lookup(
        limited.range(10).selectExpr("id AS value", "-id AS code"), "value", "left"
    )
    large_lookup = Lookup(
        limited.range(5_000).selectExpr("id AS key", "2 * id AS label"), "key", "left"
    )
    joined_df = join_lookups(make_skewed_df(limited), small_lookup, large_lookup)
    assert (plan := get_executed_plan(joined_df)).index(
        "BroadcastHashJoin"
    ) < plan.index("SortMergeJoin")
    assert collect_multiset(joined_df) == collect_multiset(
        join_lookups_with_aqe(make_skewed_df(limited), small_lookup, large_lookup)
    )


def test_join_reordering_respects_condition_dependencies(limited):
    small_lookup = Lookup(
        limited.range(10).selectExpr("id AS value", "-id AS code"), "value", "left"
    )
    large_lookup = Lookup(
        limited.range(5_000).selectExpr("id AS key", "2 * id AS label"),
        "key",
        "left",
        "code < label",
    )
    assert collect_multiset(
        join_lookups(make_skewed_df(limited), small_lookup, large_lookup)
    ) == collect_multiset(
        join_lookups_with_aqe(make_skewed_df(limited), small_lookup, large_lookup)
    )


def test_lookup_with_known_row_count_avoids_shuffling_much_larger_input(limited):
    df = make_skewed_df(limited)
    lookup = Lookup(limited.range(400).toDF("key"), "key", most_rows=400)
    assert "hashpartitioning" not in get_executed_plan(join_lookups(df, lookup))
    assert collect_multiset(join_lookups(df, lookup)) == collect_multiset(
        join_lookups_with_aqe(df, lookup)
    )


def test_lookups_with_known_row_counts_are_broadcast_only_within_heap_and_size_limits(
    limited, shuffling
):
    def count_broadcasts(session, size, max_rows):
        tables = {key: session.range(size).toDF(key) for key in ("key", "value")}
        strategies = choose_join_strategies(
            make_skewed_df(session), tables, dict.fromkeys(tables, max_rows)
        )
        return list(strategies.values()).count(Broadcast())

    assert count_broadcasts(limited, 400, 400) == 2
    assert count_broadcasts(limited, 400, min_heap_bytes(limited) // 600) == 1
    assert (
        count_broadcasts(limited, 600, 600)
        == count_broadcasts(shuffling, 400, 400)
        == 0
    )


def test_small_lookups_filter_before_shuffle_and_add_string_columns_after(limited):
    df = make_skewed_df(limited).selectExpr("*", "value % 7 AS day")
    lookups = (
        Lookup(
            limited.range(6).selectExpr("id AS day", "'Day ' || id AS day_name"), "day"
        ),
        Lookup(limited.range(5_000).selectExpr("id AS key", "2 * id AS label"), "key"),
        Lookup(limited.range(100).toDF("value"), "value"),
    )
    joined_df = join_lookups(df, *lookups)
    assert re.findall(r"Join \[(\w+)#", get_executed_plan(joined_df)) == [
        "day",
        "key",
        "value",
    ]
    assert collect_multiset(joined_df) == collect_multiset(
        join_lookups_with_aqe(df, *lookups)
    )
