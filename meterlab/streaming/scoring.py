"""Streaming jobs that score hourly rows and full requests, reusing the batch scoring code."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterlab.frames import create_small_df
from meterlab.models.release import Release
from meterlab.plans.requests import ANSWER_SCHEMA, RequestScorer
from meterlab.plans.scoring import (
    ForecastContext,
    convert_to_consumption,
    build_forecast_context,
    load_model_release,
)
from meterlab.session import run_concurrently
from meterlab.sources.inputs import Inputs, Source
from meterlab.sources.requests import distinct_requests
from meterlab.storage.scratch import discarding_intermediates, materialize
from meterlab.storage.store import TableStore
from meterlab.streaming.inbox import (
    MAX_FILES_PER_BATCH,
    format_batch_name,
    process_available,
    with_checkpoint,
)
from meterlab.streaming.merged_table import MergedTable

__all__ = ["stream_bulk_scoring", "request_scoring_stream"]

_PREDICTION_SCHEMA = "row_id bigint, meter int, prediction double, model_version string"


def prediction_writer(
    rows: DataFrame,
    context: ForecastContext,
    models: Release,
    store: TableStore,
    model_name: str = "boost_a",
) -> DataStreamWriter:
    """Return a writer that appends a prediction and model version for each hourly row.

    Both are null for rows that cannot be scored. Pass a context materialized with ``stored()`` to avoid
    repeating the forecast cleaning in every micro-batch.
    """

    @discarding_intermediates()
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        features = context.narrowed_to(batch_df).with_features(batch_df)
        scored_df = convert_to_consumption(
            models.predict(features, [model_name]), [model_name]
        )
        prediction = F.col(model_name)
        version = F.when(prediction.isNotNull(), models.version())
        output_df = scored_df.select(
            "row_id",
            "meter",
            prediction.alias("prediction"),
            version.alias("model_version"),
        )
        store.append("predictions", format_batch_name(batch_id), output_df)

    return with_checkpoint(rows, store).foreachBatch(score_batch)


def read_predictions(store: TableStore) -> DataFrame:
    """Return all predictions written by ``prediction_writer``."""
    return store.read_parts("predictions", _PREDICTION_SCHEMA)


@discarding_intermediates()
def stream_bulk_scoring(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming hourly rows using the stored forecast and the released models."""
    inputs = Inputs.of(spark, source)
    store = TableStore(spark, output_dir)
    context, models = run_concurrently(
        spark,
        lambda: build_forecast_context(inputs).stored(),
        lambda: load_model_release(inputs),
    )
    writer = partial(prediction_writer, context=context, models=models, store=store)
    process_available(inputs, "scoring_rows", writer, store, inbox, batch_files)
    return read_predictions(store)


def answer_writer(
    requests: DataFrame, scorer: RequestScorer, store: TableStore
) -> DataStreamWriter:
    """Return a writer that scores each incoming request exactly once.

    Each micro-batch writes all its output to a directory under ``batches``, which is committed only when
    complete. Requests are deduplicated against a table of processed IDs. Streaming ``dropDuplicates`` would
    keep every ID in state indefinitely and shuffle all copies of a request to a single task.
    """
    answered_ids = MergedTable(
        store,
        "answered_ids",
        "request_id bigint",
        "request_id",
        lambda df: df.distinct(),
    )

    @discarding_intermediates()
    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batches/{format_batch_name(batch_id)}"
        request_ids = materialize(batch_df.select("request_id").distinct())
        if not store.has(batch_name):
            in_id_range = F.col("request_id").between(
                *request_ids.agg(F.min("request_id"), F.max("request_id")).first()
            )
            processed_ids = answered_ids.rows_before(batch_id).filter(in_id_range)
            duplicate_ids = materialize(
                processed_ids.join(request_ids, "request_id", "left_semi")
            )
            with store.new_version(batch_name) as batch_dir:
                new_requests = distinct_requests(batch_df).join(
                    duplicate_ids, "request_id", "left_anti"
                )
                scorer.answer(new_requests, TableStore(store.spark, batch_dir))
        answered_ids.merge(request_ids, batch_id)

    return with_checkpoint(requests, store).foreachBatch(score_batch)


def read_answers(store: TableStore) -> DataFrame:
    """Return all responses written by ``answer_writer``."""
    spark = store.spark
    paths = [
        TableStore(spark, batch_dir).path("answers")
        for batch_dir in store.parts("batches")
    ]
    return (
        spark.read.schema(ANSWER_SCHEMA).parquet(*paths)
        if paths
        else create_small_df(spark, [], ANSWER_SCHEMA)
    )


@discarding_intermediates()
def request_scoring_stream(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    inbox: str | None = None,
    batch_files: int = MAX_FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming request exactly once, even across restarts and duplicate deliveries."""
    inputs = Inputs.of(spark, source)
    store = TableStore(spark, output_dir)
    writer = partial(answer_writer, scorer=RequestScorer.load(inputs), store=store)
    process_available(inputs, "scoring_requests", writer, store, inbox, batch_files)
    return read_answers(store)
