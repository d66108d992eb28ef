"""Access to the input tables that jobs read from."""

from __future__ import annotations

import os
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.domain import Period
from meterlab.functions.numeric import nan_to_null
from meterlab.sources.csv_lines import read_lines
from meterlab.sources.schemas import INPUT_SCHEMAS

# Largest UTC offset of any time zone.
_MAX_UTC_OFFSET = timedelta(hours=14)

# Fallback used to build a period when the tables are empty.
PLACEHOLDER_TIMESTAMP = datetime(1970, 1, 1)


@dataclass(frozen=True)
class Inputs:
    """A directory containing ``<table>.parquet`` for each input table, and the periods that the tables cover.

    A period that is not set explicitly is read from the METERLAB_HISTORY or METERLAB_FORECAST
    environment variable, formatted as ``FIRST/LAST``, or otherwise inferred from the data.

    ``release`` is the directory of a saved release to score with, overriding the ``model_bundles`` table.
    ``deliveries`` is a directory with CSV files under ``meter``, ``weather`` and ``building``, overriding
    the ``csv_lines`` table. ``tables`` overrides stored tables with the given DataFrames.
    """

    spark: SparkSession
    folder: str
    fixed_history: Period | None = None
    fixed_forecast: Period | None = None
    release: str | None = None
    deliveries: str | None = None
    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> Inputs:
        """Create an ``Inputs`` with default settings from a path, or return an existing instance unchanged."""
        return source if isinstance(source, Inputs) else cls(spark, str(source))

    @cached_property
    def history(self) -> Period:
        """The training period, in local time."""
        return self.fixed_history or self._find_period(
            "METERLAB_HISTORY", "meter_readings", "weather_history"
        )

    @cached_property
    def forecast(self) -> Period:
        """The forecast period, in local time."""
        return self.fixed_forecast or self._find_period(
            "METERLAB_FORECAST", "scoring_rows", "weather_forecast"
        )

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str, where: Column | None = None) -> DataFrame:
        """Read an input table, converting NaN to null.

        A predicate on a floating-point column is pushed down to the Parquet scan only if passed as
        ``where``, which is applied both before and after the conversion. It must not match nulls.
        """
        df = self.tables.get(table)
        if df is None:
            df = self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(self.path(table))
        if where is None:
            return without_nan(df)
        return without_nan(df.filter(where)).filter(where)

    def delivered_lines(self, dataset: str) -> DataFrame:
        """Read the raw lines of the CSV files delivered for ``dataset``."""
        if self.deliveries is None:
            return self.read("csv_lines").filter(F.col("dataset") == dataset)
        return read_lines(self.spark, f"{self.deliveries}/{dataset}", dataset)

    def _find_period(self, env_var: str, table: str, weather_table: str) -> Period:
        """Use ``env_var`` or the table's time range, clamped to weather coverage to guard against mistyped years."""
        if env_value := os.environ.get(env_var):
            return Period(*map(datetime.fromisoformat, env_value.split("/")))
        table_range, weather_range = get_time_range(self.read(table)), get_time_range(
            self.read(weather_table)
        )
        if table_range and weather_range:
            table_range = [
                min(
                    max(ts, weather_range[0] - _MAX_UTC_OFFSET),
                    weather_range[1] + _MAX_UTC_OFFSET,
                )
                for ts in table_range
            ]
        return Period.spanning(
            *(table_range or weather_range or [PLACEHOLDER_TIMESTAMP])
        )


Source = str | Inputs


def get_time_range(df: DataFrame) -> list[datetime]:
    """Return the minimum and maximum ``ts``, or an empty list if there are no rows."""
    return [ts for ts in df.agg(F.min("ts"), F.max("ts")).first() if ts]


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_columns = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nan_to_null(F.col(name)) for name in float_columns})
