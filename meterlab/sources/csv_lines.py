"""Parse and validate CSV deliveries stored as a table of lines, where each file has its own header.

Lines are joined to their file's header, so no task has to hold an entire file in memory.
"""

import math
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from meterlab.domain import WEATHER_BOUNDS, WEATHER_MEASURES
from meterlab.frames import aggregate_by_label
from meterlab.functions.text import split_csv_line, normalize_field, parse_text
from meterlab.operators.joins import estimate_size_bytes, join_dimension
from meterlab.storage.scratch import materialize

# Spark starts a task for every few dozen files, however small they are. Partitions are coalesced to this target size.
TEXT_BYTES_PER_TASK = 32 * 2**20


class Field(NamedTuple):
    """A CSV column definition. ``mandatory`` columns must be non-null; ``expected`` columns must be in the header."""

    header: str
    data_type: DataType
    mandatory: bool = False
    expected: bool = True

    @property
    def column(self) -> str:
        return "ts" if self.header == "timestamp" else self.header


LAYOUTS = {
    "meter": (
        Field("building_id", LongType(), mandatory=True),
        Field("meter", IntegerType(), mandatory=True),
        Field("timestamp", TimestampNTZType(), mandatory=True),
        Field("meter_reading", DoubleType(), expected=False),
    ),
    "weather": (
        Field("site_id", LongType(), mandatory=True),
        Field("timestamp", TimestampNTZType(), mandatory=True),
        *(
            Field(measure, DoubleType(), expected=measure in WEATHER_BOUNDS)
            for measure in WEATHER_MEASURES
        ),
    ),
    "building": (
        Field("site_id", LongType(), mandatory=True),
        Field("building_id", LongType(), mandatory=True),
        Field("primary_use", StringType(), mandatory=True),
        Field("square_feet", IntegerType(), mandatory=True),
        Field("year_built", DoubleType(), expected=False),
        Field("floor_count", DoubleType(), expected=False),
    ),
}


def read_lines(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """Read the text files under ``path`` into the ``csv_lines`` schema. Large files are read and numbered in parallel.

    Each file block is read once and materialized with consecutive ids. Within a block, the line number is the
    id plus a constant offset, which avoids sorting the lines.
    """
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    lines_df = text_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("id"),
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(estimate_size_bytes(text_df) / TEXT_BYTES_PER_TASK),
    )
    stored_df = materialize(lines_df.coalesce(num_partitions))
    blocks_df = stored_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = materialize(
        blocks_df.select(
            "file_name", "block", (last_line_no - F.col("last_id")).alias("shift")
        )
    )
    return join_dimension(
        stored_df, offsets_df, ["file_name", "block"], spread_by="id"
    ).select(
        "file_name",
        F.lit(dataset).alias("dataset"),
        (F.col("id") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def parse_lines(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Parse each non-blank line after the header, returning its raw text, a ``status`` and typed columns.

    The status is the first match among ``field_count`` (malformed quoting, no header, or a field count
    that differs from the header's), ``bad_value``, ``missing_value`` and ``ok``. Parsed values are
    only reliable for ``ok`` lines.
    """
    layout = LAYOUTS[dataset]
    status = (
        F.when(~F.col("_fits_header"), "field_count")
        .when(reduce(or_, map(_is_unparsed, layout)), "bad_value")
        .when(
            reduce(
                or_, (F.isnull(field.column) for field in layout if field.mandatory)
            ),
            "missing_value",
        )
        .otherwise("ok")
    )
    validated_df = (
        _read_fields(lines_df, dataset)
        .filter(_is_record())
        .withColumn("status", status)
    )
    return validated_df.select(
        "file_name",
        "line_no",
        "line_text",
        "status",
        *(field.column for field in layout),
    )


def check_conformance(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Report header presence and counts of null and unparseable values for each file and expected column."""
    is_well_formed = _is_record() & F.col("_fits_header")

    def build_field_aggs(field: Field) -> dict[str, Column]:
        in_header = F.isnotnull(f"_place_{field.column}")
        return {
            "present": F.bool_or(in_header),
            "null_values": F.count_if(
                is_well_formed & in_header & F.isnull(f"_text_{field.column}")
            ),
            "bad_values": F.count_if(is_well_formed & _is_unparsed(field)),
        }

    aggs = {
        field.header: build_field_aggs(field)
        for field in LAYOUTS[dataset]
        if field.expected
    }
    report_df = aggregate_by_label(
        _read_fields(lines_df, dataset), "column_name", aggs, by=["file_name"]
    )
    return report_df.withColumn(
        "conforms", F.col("present") & (F.col("bad_values") == 0)
    )


def _read_fields(lines_df: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's lines with the header position, text and parsed value of each field in its layout."""
    layout = LAYOUTS[dataset]
    dataset_df = lines_df.filter(F.col("dataset") == dataset).drop("dataset")
    fields = F.col("_fields")
    # Materialize the headers for an accurate size estimate. If they can be broadcast, the lines are not shuffled.
    headers_df = materialize(
        dataset_df.filter(F.col("line_no") == 1)
        .withColumn("_fields", split_csv_line(F.col("line_text")))
        .select(
            "file_name",
            F.array_size(fields).alias("_width"),
            *(
                F.nullifzero(F.array_position(fields, f.header))
                .cast("int")
                .alias(f"_place_{f.column}")
                for f in layout
            ),
        )
    )
    text_columns = {
        f"_text_{f.column}": normalize_field(
            F.try_element_at(fields, f"_place_{f.column}"), f.data_type
        )
        for f in layout
    }
    return (
        join_dimension(dataset_df, headers_df, "file_name", spread_by="line_no")
        .withColumn("_fields", split_csv_line(F.col("line_text")))
        .withColumns(
            {
                "_fits_header": F.coalesce(
                    F.array_size(fields) == F.col("_width"), F.lit(False)
                ),
                **text_columns,
            }
        )
        .withColumns(
            {
                f.column: parse_text(F.col(f"_text_{f.column}"), f.data_type)
                for f in layout
            }
        )
    )


def _is_record() -> Column:
    return (F.col("line_no") > 1) & (F.trim("line_text") != "")


def _is_unparsed(field: Field) -> Column:
    return F.isnotnull(f"_text_{field.column}") & F.isnull(field.column)
