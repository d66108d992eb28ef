"""Document table conventions and helpers shared by all operators."""

import math

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"

# Small inputs are still split into up to this many partitions so that they use multiple cores.
_SMALL_INPUT_PARTITIONS = 16


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_columns`` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def row_key() -> Column:
    """Return a join key that distinguishes documents even with null or duplicate ids. As a struct, it is null-safe."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def write_order_index(docs: DataFrame) -> Column:
    """Return an index that increases in the order a single Spark job wrote the rows of ``docs`` to Parquet.

    Spark reads a directory's files largest first, so file order is derived from the task and file numbers in the names.
    Rows from any other source are numbered in read order.
    """
    try:
        metadata = docs.metadataColumn("_metadata")
        docs.select(metadata["row_index"])
    except AnalysisException:
        return F.monotonically_increasing_id()

    def extract_number(pattern: str) -> Column:
        return F.zeroifnull(
            F.regexp_extract(metadata["file_name"], pattern, 1).try_cast("long")
        )

    task_index = extract_number(r"^part-(\d+)")
    file_index = extract_number(r"-c(\d+)\.")
    return (
        F.shiftleft(task_index, 40)
        + F.shiftleft(file_index, 28)
        + metadata["row_index"]
    )


def get_partition_count(total_size: int, partition_size: int) -> int:
    """Return the partition count for ``total_size``. It depends only on the data, so results match across clusters."""
    min_partitions = min(
        _SMALL_INPUT_PARTITIONS,
        math.ceil(total_size * _SMALL_INPUT_PARTITIONS / partition_size),
    )
    return max(1, min_partitions, math.ceil(total_size / partition_size))


def assign_blocks(texts: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Assign each document to a ``block`` of about ``block_bytes`` and return the result with the block count.

    The block id is a hash of the row, so it is deterministic across passes and task retries, and
    duplicates of a text are spread over all blocks.
    """
    num_blocks = get_partition_count(
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0, block_bytes
    )
    return (
        texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        ),
        num_blocks,
    )


def sort_block(block: pa.Table) -> pa.Table:
    """Sort a block's documents into a deterministic order, independent of input order."""
    return block.combine_chunks().sort_by(
        [("doc_id", "ascending"), ("text", "ascending")]
    )
