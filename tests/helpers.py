"""Helpers for building test tables and comparing results."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlab.sources.schemas import INPUT_SCHEMAS
from meterlab.specifications import render_specification

NAN = float("nan")


def hour(offset: float, origin: datetime = datetime(2016, 1, 1)) -> datetime:
    return origin + timedelta(hours=offset)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def write_inputs(input_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write input tables from tuples to Parquet files in ``input_dir``. Omitted tables are written empty."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), input_dir / f"{name}.parquet"
        )
    return str(input_dir)


def query(input_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB, with the tables in ``input_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def expected(input_dir: str, job_name: str) -> pa.Table:
    """Return a job's expected result by running its SQL specification."""
    return query(input_dir, render_specification(job_name))


def assert_same_rows(
    actual: pa.Table, reference: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that both tables contain the same rows in any order, with floats equal within ``tolerance``."""
    assert actual.column_names == reference.column_names
    assert actual.num_rows == reference.num_rows
    exact_columns = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    float_columns = [f.name for f in actual.schema if pa.types.is_floating(f.type)]

    def sort_table(table: pa.Table) -> pa.Table:
        sort_keys = {name: table[name] for name in exact_columns} | {
            name: np.round(table[name].to_numpy(), 6) for name in float_columns
        }
        return table.take(
            pc.sort_indices(
                pa.table(sort_keys), [(name, "ascending") for name in sort_keys]
            )
        )

    actual, reference = sort_table(actual), sort_table(reference)
    for name in actual.column_names:
        if name in float_columns:
            assert (
                actual[name].is_null().equals(reference[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], reference[name], rtol=1e-9, atol=tolerance, err_msg=name
            )
        elif not actual[name].equals(reference[name]):
            assert actual[name].to_pylist() == reference[name].to_pylist(), name


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_is_lasso_optimum(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, penalty: float
) -> None:
    """Assert the KKT conditions, which are necessary and sufficient for a minimum of the lasso objective."""
    x_centred = x - x.mean(axis=0)
    negative_gradient = x_centred.T @ (y - y.mean() - x_centred @ weights) / len(y)
    tolerance = 1e-8 * y.std()
    assert (np.abs(negative_gradient) <= penalty + tolerance).all()
    np.testing.assert_allclose(
        negative_gradient[weights != 0],
        penalty * np.sign(weights[weights != 0]),
        atol=tolerance,
    )


def lasso_by_gradient_descent(
    x: np.ndarray, y: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit a lasso by proximal gradient descent and return the intercept and weights.

    This reference implementation is slow, but independent of the library's solver.
    """
    x_centred = x - x.mean(axis=0)
    gram = x_centred.T @ x_centred / len(y)
    target_covariance = x_centred.T @ y / len(y)
    step_size = 1 / np.linalg.norm(gram, 2)
    weights = np.zeros(x.shape[1])
    for _ in range(3000):
        updated_weights = weights + step_size * (target_covariance - gram @ weights)
        weights = np.sign(updated_weights) * np.maximum(
            np.abs(updated_weights) - step_size * penalty, 0
        )
    return y.mean() - x.mean(axis=0) @ weights, weights


def rmse(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.asarray(predicted) - np.asarray(actual)) ** 2)))


@contextmanager
def counting_jobs(spark: SparkSession, counts: list[int]) -> Iterator[None]:
    """Append the number of Spark jobs that the block runs to ``counts``."""
    sc, job_group_id = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    counts.append(len(sc.statusTracker().getJobIdsForGroup(job_group_id)))
