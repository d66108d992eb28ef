import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterlab.models.encoder import Encoder
from meterlab.models.fitting import Experiment
from meterlab.operators import encoding
from meterlab.operators.readings import assign_split
from tests.helpers import collect_tuples

GROUP_KEYS = ["meter"]
FEATURES = ["primary_use", "country", "x"]
ROW_SCHEMA = "row_id bigint, meter int, primary_use string, country string, x double, target double"


def test_labels_are_rare_only_below_threshold_and_with_cardinality_above_ten(table):
    ten_labels = [
        (0, "big", 991),
        *((0, f"small {i}", 1) for i in range(9)),
        (0, None, 5),
    ]
    eleven_labels = [
        (1, "big", 83),
        (1, "on the line", 5),
        (1, "below", 4),
        *((1, f"small {i}", 1) for i in range(8)),
    ]
    totals = table(
        "meter int, use string, rows bigint",
        [*ten_labels, *eleven_labels, (1, None, 900)],
    )
    frequent_labels = collect_tuples(
        encoding.fit_frequent_labels(totals, GROUP_KEYS, "use")
    )
    assert len([label for meter, label in frequent_labels if meter == 0]) == 10
    assert [label for meter, label in frequent_labels if meter == 1] == [
        "big",
        "on the line",
    ]


def test_unseen_labels_and_meters_map_to_rare_and_nulls_are_preserved(table):
    df = table(
        "row_id int, meter int, use string",
        [(0, 0, "Shop"), (1, 0, "shop"), (2, 1, "Shop"), (3, 0, None)],
    )
    grouped = encoding.group_rare_labels(
        df, table("meter int, use string", [(0, "Shop")]), "use"
    )
    assert collect_tuples(grouped, "row_id", "use") == [
        (0, "Shop"),
        (1, "Rare"),
        (2, "Rare"),
        (3, None),
    ]


def test_target_encoding_is_per_meter_and_null_for_unseen_labels(table):
    train_df = table(
        "meter int, use string, y double",
        [(0, "a", 1.0), (0, "a", 2.0), (1, "a", 9.0), (0, None, 5.0)],
    )
    encodings = encoding.fit_target_encoding(
        encoding.aggregate_label_totals(train_df, ["meter", "use"], "y"),
        GROUP_KEYS,
        ["use"],
    )
    df = table(
        "row_id int, meter int, use string",
        [(0, 0, "a"), (1, 1, "a"), (2, 0, "b"), (3, 0, None)],
    )
    encoded = encoding.apply_target_encoding(df, encodings, GROUP_KEYS, ["use"])
    assert collect_tuples(encoded, "row_id", "use") == [
        (0, 1.5),
        (1, 9),
        (2, None),
        (3, None),
    ]


def test_scaler_uses_population_stddev_and_maps_constants_to_zero(table):
    df = table(
        "row_id int, meter int, x int, flat double",
        [(0, 0, 1, 0.1), (1, 0, 5, 0.1), (2, 0, None, 0.1)],
    )
    scaled = encoding.apply_scaler(
        df,
        encoding.fit_scaler(df, GROUP_KEYS, ["x", "flat"]),
        GROUP_KEYS,
        ["x", "flat"],
    )
    assert collect_tuples(scaled, "row_id", "x", "flat") == [
        (0, -1, 0),
        (1, 1, 0),
        (2, None, 0),
    ]


def test_one_hot_encoding_orders_labels_by_code_point(table):
    df = table("row_id int, use string", enumerate(["b", "B", "é", "b", None]))
    encoded = encoding.one_hot_encode(df, encoding.fit_vocabulary(df, "use"), "use")
    indicators = [row[1] for row in collect_tuples(encoded, "row_id", "indicators")]
    assert indicators == [[0, 1, 0], [1, 0, 0], [0, 0, 1], [0, 1, 0], None]


def test_encoder_falls_back_to_rare_label_then_target_mean(table, store):
    with_rare = [(0, "common", "US", 1.0)] * 30 + [
        (0, f"odd {i}", "CA", 5.0) for i in range(10)
    ]
    without_rare = [(1, "a", "US", 2.0), (1, "b", "US", 6.0)]
    train_rows = [
        (i, meter, use, country, 1.0, y)
        for i, (meter, use, country, y) in enumerate(with_rare + without_rare)
    ]
    Encoder.fit(table(ROW_SCHEMA, train_rows), FEATURES, store)
    labels = [
        (0, "common", "CA"),
        (0, "odd 3", "NZ"),
        (0, "unseen", None),
        (1, "unseen", "US"),
        (1, None, "CA"),
    ]
    df = table(
        ROW_SCHEMA,
        [(i, *row, 3.0, 0.0) for i, row in enumerate([*labels, (2, "a", "US")])],
    )

    encoder = Encoder.load(store)
    encoded = collect_tuples(encoder.encode(df), "row_id", "primary_use", "country")
    assert encoded == [
        (0, 1, 5),
        (1, 5, 2),
        (2, 5, None),
        (3, 4, 4),
        (4, None, 4),
        (5, None, None),
    ]
    scaled = collect_tuples(encoder.encode(df, FEATURES), "row_id", *FEATURES)
    assert scaled[0] == pytest.approx((0, -(3**-0.5), 3**0.5, 2))
    assert scaled[3:] == [(3, 0, 0, 2), (4, None, 0, 2), (5, None, None, None)]


def test_split_has_expected_ratios_and_is_independent_of_other_rows(spark):
    df = spark.range(20_000).select(
        F.col("id").alias("row_id"), (F.col("id") >= 10_000).cast("int").alias("meter")
    )
    full_df = df.withColumn("split", assign_split())
    ratios = [
        count / 10_000
        for *_, count in collect_tuples(full_df.groupBy("meter", "split").count())
    ]
    assert ratios == pytest.approx([0.18, 0.70, 0.12, 0.20, 0.60, 0.20], abs=0.015)
    subset_df = (
        df.filter("row_id BETWEEN 9000 AND 11000")
        .repartition(7)
        .withColumn("split", assign_split())
    )
    assert subset_df.exceptAll(full_df).isEmpty()


def test_experiment_rows_are_written_with_zstd_compression(table, store):
    df = table(ROW_SCHEMA, [(0, 0, "Shop", "US", 1.0, 2.0)]).withColumnRenamed(
        "target", "meter_reading"
    )
    [file] = Experiment.prepare(df, FEATURES, F.lit("train"), store).rows.inputFiles()
    assert pq.read_metadata(file).row_group(0).column(0).compression == "ZSTD"
