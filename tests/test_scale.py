"""Tests for physical plan properties that affect scalability: broadcasts, shuffles, skew and predicate pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from meterlab.operators import joins
from meterlab.operators.distributions import (
    count_values_by_column,
    histograms,
    weighted_moments,
)
from meterlab.operators.features import find_hot_hours, with_weather
from meterlab.operators.joins import find_hot_keys, skew_join, join_dimension
from meterlab.operators.ranking import head_and_tail, with_row_position
from meterlab.plans import consumption, outliers, preparation, weather
from meterlab.sources.csv_lines import parse_lines
from meterlab.sources.inputs import Inputs
from meterlab.storage.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    executed_plan,
    expected,
    settings,
    collect_tuples,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "16k"}
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def hot_facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and some keys are null or unmatched."""
    return spark.range(0, 6000, 1, 8).selectExpr(
        "id AS row_id", "if(id % 3 = 0, 0, nullif(id % 100, 1)) AS key"
    )


@pytest.fixture
def dimension(spark):
    return spark.range(90).selectExpr("id AS key", "-id AS attribute")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_matches_plain_join_with_and_without_broadcast(
    spark, hot_facts, dimension, how
):
    expected_df = hot_facts.join(dimension, "key", how)
    broadcast_df = join_dimension(hot_facts, dimension, "key", how)
    assert "BroadcastHashJoin" in executed_plan(broadcast_df)
    with settings(spark, NO_BROADCAST_CONF):
        shuffled_df = join_dimension(hot_facts, dimension, "key", how)
        assert "Broadcast" not in executed_plan(shuffled_df)
    assert broadcast_df.columns == shuffled_df.columns == expected_df.columns
    assert (
        collect_tuples(broadcast_df)
        == collect_tuples(shuffled_df)
        == collect_tuples(expected_df)
    )


def test_small_fact_table_prunes_large_dimension_with_broadcast_semi_join(spark):
    facts = spark.range(-2, 3).toDF("key")
    dimension = spark.range(100_000).selectExpr("id AS key", "-id AS attribute")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        joined = join_dimension(facts, dimension, "key")
        assert re.search("BroadcastHashJoin .* LeftSemi", executed_plan(joined))
    assert collect_tuples(joined) == [(-2, None), (-1, None), (0, 0), (1, -1), (2, -2)]


def test_salted_join_distributes_hot_key_across_partitions(spark, hot_facts, dimension):
    with settings(
        spark,
        NO_BROADCAST_CONF | NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"},
    ):
        sizes = (
            join_dimension(hot_facts, dimension, "key")
            .groupBy(F.spark_partition_id())
            .agg(F.count("attribute"))
            .collect()
        )
    assert max(size for _, size in sizes) < 600


def test_skew_join_salts_only_hot_keys_and_matches_plain_join(spark):
    facts = spark.range(6000).selectExpr(
        "id AS row_id", "if(id < 2000, 0, nullif(id, 5000)) AS key"
    )
    lookup_df = spark.range(5500).selectExpr("id AS key", "-id AS attribute")
    hot_keys = find_hot_keys(facts, ["key"])
    assert list(hot_keys.parts.values()) == [34]
    assert (
        find_hot_keys(lookup_df, ["key"]).parts
        == find_hot_keys(lookup_df.limit(0), ["key"]).parts
        == {}
    )
    with settings(
        spark,
        NO_BROADCAST_CONF | NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": "32"},
    ):
        joined = skew_join(facts, lookup_df, ["key"], hot_keys)
        assert (
            max(
                size
                for _, size in joined.groupBy(F.spark_partition_id())
                .agg(F.count("attribute"))
                .collect()
            )
            < 600
        )
        assert collect_tuples(joined) == collect_tuples(
            facts.join(lookup_df, "key", "left")
        )


def test_sampling_detects_hot_site_hour_and_weather_join_matches_all_rows(spark):
    readings = spark.range(1_000_000).selectExpr(
        "id AS row_id",
        "if(id < 4500, 7, id % 50) AS site_id",
        "if(id < 4500, 3, id div 50 % 400) AS ts",
    )
    weather_df = spark.range(20_000).selectExpr(
        "int(id % 50) AS site_id", "id div 50 AS ts", "id AS air_temperature"
    )
    hot_keys = find_hot_hours(readings)
    assert list(hot_keys.parts.values()) == [5]
    assert (
        with_weather(readings, weather_df, hot_keys)
        .filter("air_temperature = 50 * ts + site_id")
        .count()
        == 1_000_000
    )


@pytest.mark.parametrize("hot_rows", [0, 200])
def test_large_join_uses_more_shuffle_partitions_than_session_default(
    spark, monkeypatch, hot_rows
):
    monkeypatch.setattr(joins, "SORTED_ROWS_PER_TASK", 300)
    facts = spark.range(6000).selectExpr(
        "id AS row_id", f"if(id < {hot_rows}, 0, id) AS key"
    )
    lookup_df = spark.range(6000).selectExpr("id AS key", "-id AS attribute")
    with settings(spark, NO_BROADCAST_CONF):
        joined = skew_join(facts, lookup_df, ["key"], find_hot_keys(facts, ["key"]))
        sizes = [
            size
            for _, size in joined.groupBy(F.spark_partition_id())
            .agg(F.count("attribute"))
            .collect()
        ]
        assert executed_plan(joined).count("Exchange hashpartitioning") == 2
    assert sum(sizes) == 6000 and max(sizes) < 500


def test_rows_are_numbered_across_partitions(spark, hot_facts):
    df = hot_facts.withColumn("key", (F.col("row_id") % 10 == 0).cast("int"))
    with settings(spark, NO_COALESCE_CONF):
        numbered = collect_tuples(
            with_row_position(df, ["key"], [F.desc("row_id")]),
            "key",
            "position",
            "row_id",
            "group_size",
        )
    groups = {
        key: [i for i in reversed(range(6000)) if (i % 10 == 0) == key]
        for key in (0, 1)
    }
    assert numbered == [
        (key, position, i, len(ids))
        for key, ids in groups.items()
        for position, i in enumerate(ids)
    ]


def test_head_and_tail_avoid_global_sort_and_may_overlap(spark, hot_facts):
    assert (
        executed_plan(head_and_tail(hot_facts.repartition(3), "row_id", 3)).count(
            "TakeOrderedAndProject"
        )
        == 2
    )
    result = head_and_tail(spark.range(3), "id", 2)
    assert collect_tuples(result) == [
        ("head", 1, 0),
        ("head", 2, 1),
        ("tail", 1, 1),
        ("tail", 2, 2),
    ]


def test_training_table_is_unchanged_with_broadcast_disabled(spark, tiny_data):
    with settings(spark, NO_BROADCAST_CONF):
        train_df = preparation.build_training_table(Inputs(spark, tiny_data))
        assert not re.search(
            "Broadcast|Cartesian|SinglePartition", executed_plan(train_df)
        )
        assert_same_rows(
            train_df.toArrow(), expected(tiny_data, "training_table_build")
        )


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        (outliers.extreme_meters, "GreaterThan(meter_reading,1000000.0)"),
        (consumption.monthly_electricity_by_site, "EqualTo(meter,0)"),
        (weather.site_weather_extract, "GreaterThanOrEqual(ts,"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_data, job, pushed):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert pushed in executed_plan(job(spark, sample_data))


def test_weather_grid_and_linear_fill_share_shuffles_and_avoid_python_udfs(
    spark, tiny_data
):
    plan = executed_plan(weather.weather_linear_fill(spark, tiny_data))
    assert plan.count("Exchange hashpartitioning") == 2
    assert not re.search("Python|InArrow|cloud_coverage", plan)


def test_cubic_fill_adds_only_sites_shuffle_with_broadcast_disabled(spark, tiny_data):
    with settings(spark, NO_BROADCAST_CONF):
        assert (
            executed_plan(weather.weather_cubic_fill(spark, tiny_data)).count(
                "Exchange hashpartitioning"
            )
            == 3
        )


def test_csv_lines_join_headers_without_shuffle(spark, sample_data):
    with settings(spark, SMALL_BROADCAST_CONF):
        assert "hashpartitioning" not in executed_plan(
            parse_lines(Inputs(spark, sample_data).read("csv_lines"), "meter")
        )


def test_value_counts_are_not_shuffled_to_join_column_totals(spark):
    counts = materialize(count_values_by_column(spark.range(50_000), ["id"]))
    group_keys = ["column_name"]
    with settings(spark, SMALL_BROADCAST_CONF):
        for report in (
            weighted_moments(counts, group_keys),
            histograms(counts, group_keys, F.lit(4)),
        ):
            shuffle_inputs = re.findall(
                r"Exchange hashpartitioning.*\n(.*)", executed_plan(report)
            )
            assert shuffle_inputs and all(
                "partial_sum" in child or "Generate" in child
                for child in shuffle_inputs
            )
