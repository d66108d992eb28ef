"""Batch scoring of the forecast period and export of the predictions."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.domain import BLENDS, ELECTRICITY, MODELS, SCORING_FEATURES
from meterlab.frames import settled
from meterlab.functions.clock import timestamp_literal, day_of
from meterlab.functions.meters import from_log_scale, to_site_units, to_log_scale
from meterlab.models.fitting import evaluate_by_split, has_all_features
from meterlab.models.release import Release
from meterlab.operators.features import (
    find_hot_hours,
    repair_buildings,
    with_calendar,
    with_weather,
    with_weather_features,
)
from meterlab.operators.grouping import reduce_by_key
from meterlab.operators.joins import can_broadcast, join_dimension
from meterlab.operators.profiling import describe_columns
from meterlab.operators.quality import (
    check_no_nulls,
    reconcile_predictions,
    require_passed,
)
from meterlab.operators.readings import assign_split
from meterlab.operators.weather import DONOR_COLUMN, repair_weather
from meterlab.plans.preparation import build_training_table
from meterlab.session import run_concurrently
from meterlab.sources.exports import read_exports, write_exports
from meterlab.sources.inputs import Inputs, Source
from meterlab.storage.scratch import discarding_intermediates, materialize
from meterlab.storage.store import TableStore

__all__ = [
    "scoring_features",
    "feature_null_gate",
    "bulk_scoring",
    "prediction_reconciliation",
    "prediction_summary",
    "submission_export",
    "shared_model_scoring",
    "area_scaled_predictions",
    "released_model_error",
    "baseline_savings",
]

EXPORTED_MODELS = (*MODELS, *BLENDS)


class ForecastContext(NamedTuple):
    """Lookup tables used to build features for any hour in the forecast period."""

    buildings: DataFrame
    weather: DataFrame
    holidays: DataFrame

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add all features, ``site_id`` and the site's ``reports_kbtu`` flag to the scoring rows."""
        with_buildings = join_dimension(rows, self.buildings, "building_id")
        return with_calendar(
            with_weather(with_buildings, self.weather, find_hot_hours(rows)),
            self.holidays,
        )

    def stored(self) -> Self:
        """Materialize the prepared weather, sorted by time within partitions, for reuse across batches."""
        return self._replace(
            weather=materialize(self.weather.sortWithinPartitions("ts", "site_id"))
        )

    def narrowed_to(self, batch: DataFrame) -> Self:
        """Prune weather to the batch's sites and hours, so that the rest is never shuffled and mostly not read."""
        join_keys = materialize(
            join_dimension(batch, self.buildings, "building_id")
            .select("site_id", "ts")
            .distinct()
        )
        min_ts, max_ts = join_keys.agg(F.min("ts"), F.max("ts")).first()
        weather = self.weather.filter(
            F.col("ts").between(timestamp_literal(min_ts), timestamp_literal(max_ts))
            if min_ts
            else F.lit(False)
        )
        if can_broadcast(join_keys):
            weather = weather.join(
                F.broadcast(join_keys), join_keys.columns, "left_semi"
            )
        return self._replace(weather=weather)


def prepare_buildings_with_sites(inputs: Inputs) -> DataFrame:
    """Join repaired buildings to their site's country, unit and donor, and materialize for repeated lookups."""
    sites = inputs.read("sites").select(
        "site_id", "country", "reports_kbtu", DONOR_COLUMN
    )
    return materialize(
        join_dimension(
            repair_buildings(inputs.read("buildings")),
            sites,
            "site_id",
            spread_by="building_id",
        )
    )


def build_forecast_context(inputs: Inputs) -> ForecastContext:
    """Build the forecast context, repairing the buildings and the weather forecast concurrently."""
    buildings, weather = run_concurrently(
        inputs.spark,
        lambda: prepare_buildings_with_sites(inputs),
        lambda: repair_weather(
            inputs.read("weather_forecast"), inputs.read("sites"), inputs.forecast
        ),
    )
    return ForecastContext(
        buildings, with_weather_features(weather), inputs.read("holiday_calendar")
    )


def load_model_release(inputs: Inputs) -> Release:
    """Load the release specified by the inputs, or build one from ``model_bundles`` if none is set."""
    if inputs.release is not None:
        return Release.load(inputs.spark, inputs.release)
    return Release.from_bundles(inputs.read("model_bundles"))


def convert_to_consumption(
    log_predictions: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Convert the given log-scale prediction columns to consumption in the units of each row's site."""
    return log_predictions.withColumns(
        {name: to_site_units(from_log_scale(F.col(name))) for name in columns}
    )


def blend_columns() -> dict[str, Column]:
    """Return the weighted averages of the two boosted models' predictions, keyed by blend name."""
    return {
        name: weight_a * F.col("boost_a") + weight_b * F.col("boost_b")
        for name, (weight_a, weight_b) in BLENDS.items()
    }


def with_blends(predictions: DataFrame) -> DataFrame:
    """Add the weighted averages of the two boosted models' predictions."""
    return predictions.withColumns(blend_columns())


def scoring_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the released models' features for each scoring row, with nulls where data is missing."""
    return build_scoring_features(Inputs.of(spark, source)).select(
        "row_id", *SCORING_FEATURES, "site_id", "meter"
    )


@discarding_intermediates()
def feature_null_gate(
    spark: SparkSession, source: Source, strict: bool = False
) -> DataFrame:
    """Count missing values per model input. With ``strict``, raise a ``DataQualityError`` if there are any."""
    features = scoring_features(spark, source).drop("row_id")
    report = settled(check_no_nulls(features, features.columns))
    return require_passed(report) if strict else report


@discarding_intermediates()
def bulk_scoring(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Score each row with the three released models for its meter type, in the units of its site.

    Rows with missing features get null predictions. With ``strict``, they fail the job before scoring.
    """
    features, models = _load_features_and_models(Inputs.of(spark, source))
    if strict:
        require_passed(check_no_nulls(features, models.features))
    predictions = convert_to_consumption(models.predict(features, MODELS), MODELS)
    return TableStore(spark, output_dir).write(
        "predictions", predictions.select("row_id", "site_id", "meter", *MODELS)
    )


def prediction_reconciliation(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Reconcile the stored predictions against the scoring rows, per meter code and model."""
    scoring_rows = Inputs.of(spark, source).read("scoring_rows")
    return reconcile_predictions(
        scoring_rows, bulk_scoring(spark, source, output_dir), MODELS
    )


def prediction_summary(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics and exact quartiles per model, to catch anomalous predictions before export."""
    return describe_columns(
        bulk_scoring(spark, source, output_dir), MODELS
    ).withColumnRenamed("column_name", "model")


def submission_export(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export predictions for each released model and three blends in the template format, and read them back."""
    inputs = Inputs.of(spark, source)
    store = TableStore(spark, output_dir)
    predictions = bulk_scoring(spark, inputs, store.root)
    write_exports(
        predictions, inputs.read("submission_template"), MODELS, store, blend_columns()
    )
    return read_exports(store, EXPORTED_MODELS)


def shared_model_scoring(
    spark: SparkSession, source: Source, meter: int = ELECTRICITY
) -> DataFrame:
    """Score all meter types with the boosted model for ``meter``, using each type's own encoders and scaler."""
    features, models = _load_features_and_models(Inputs.of(spark, source))
    log_predictions = models.predict(features, ["boost_a"], shared_meter=meter)
    return log_predictions.select(
        "row_id", "meter", from_log_scale(F.col("boost_a")).alias("prediction")
    )


def area_scaled_predictions(spark: SparkSession, source: Source) -> DataFrame:
    """Rescale predictions by floor area relative to the meter type's mean, for targets standardised by area."""
    features, models = _load_features_and_models(Inputs.of(spark, source))
    log_predictions = models.predict(
        features.withColumn("area", F.col("square_feet")), ["boost_a"]
    )
    area = F.col("area").alias("square_feet")
    prediction = from_log_scale(F.col("boost_a")).alias("prediction")
    predictions = materialize(
        log_predictions.select("row_id", "meter", area, prediction)
    ).filter(F.isnotnull("prediction"))
    mean_areas = materialize(
        predictions.groupBy("meter").agg(F.avg("square_feet").alias("mean_area"))
    )
    scaled = F.try_divide(
        F.col("prediction") * F.col("square_feet"), F.col("mean_area")
    )
    return join_dimension(predictions, mean_areas, "meter").select(
        *predictions.columns, scaled.alias("scaled_prediction")
    )


@discarding_intermediates()
def released_model_error(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the log-scale error of the released models on historical data, per meter type and split."""
    inputs = Inputs.of(spark, source)
    table, models = run_concurrently(
        spark, lambda: build_training_table(inputs), lambda: load_model_release(inputs)
    )
    labelled = table.withColumns(
        {"split": assign_split(), "target": to_log_scale(F.col("meter_reading"))}
    )
    return settled(evaluate_by_split(models, labelled, MODELS))


def baseline_savings(
    spark: SparkSession, source: Source, model: str = "boost_a"
) -> DataFrame:
    """Estimate monthly savings per meter as the released model's weather-adjusted baseline minus actual usage.

    Duplicate readings are resolved by keeping the last one ingested. Hours without a valid reading are excluded
    from both sums, so outages are not counted as savings. All amounts are in common units.
    """
    inputs = Inputs.of(spark, source)
    table, models = run_concurrently(
        spark, lambda: build_training_table(inputs), lambda: load_model_release(inputs)
    )
    scorable = table.filter(
        has_all_features(models.features) & models.version().isNotNull()
    )
    # Copy building_id, because encoding overwrites it with its scaled value.
    log_predictions = models.predict(
        scorable.withColumn("building", F.col("building_id")), [model]
    )
    group_keys = ("building_id", "meter", "month_end")
    month_end = F.last_day(day_of(F.col("ts"))).alias("month_end")

    def aggregate_monthly(readings: DataFrame) -> DataFrame:
        deduplicated = readings.groupBy(*group_keys, "ts").agg(
            F.max_by("meter_reading", "row_id").alias("actual"),
            F.max_by(model, "row_id").alias("raw"),
        )
        return deduplicated.groupBy(*group_keys).agg(
            F.count("*").alias("reading_count"),
            F.sum("actual").alias("actual"),
            F.sum(from_log_scale(F.col("raw"))).alias("baseline"),
        )

    # Partitioning by building, meter and month lets the hourly and monthly aggregations share one shuffle.
    scored = log_predictions.select(
        F.col("building").alias("building_id"),
        "meter",
        month_end,
        "ts",
        "row_id",
        "meter_reading",
        model,
    )
    source_keys = inputs.read("meter_readings").select(
        "building_id", "meter", month_end
    )
    monthly_totals = reduce_by_key(
        scored, group_keys, aggregate_monthly, like=source_keys
    )
    return monthly_totals.withColumn("savings", F.col("baseline") - F.col("actual"))


def build_scoring_features(inputs: Inputs) -> DataFrame:
    """Return the scoring rows with all features added."""
    return build_forecast_context(inputs).with_features(inputs.read("scoring_rows"))


def _load_features_and_models(inputs: Inputs) -> tuple[DataFrame, Release]:
    features, models = run_concurrently(
        inputs.spark,
        lambda: build_scoring_features(inputs),
        lambda: load_model_release(inputs),
    )
    return features, models
