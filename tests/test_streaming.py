import math
from datetime import date, datetime
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from meterlab.plans.scoring import build_forecast_context, load_model_release
from meterlab.sources.inputs import Inputs
from meterlab.sources.schemas import INPUT_SCHEMAS
from meterlab.storage.files import list_folder
from meterlab.streaming import readings, scoring, weather
from meterlab.streaming.inbox import read_inbox
from meterlab.streaming.merged_table import MergedTable
from tests.fixtures import BUILDINGS, BUNDLES, SITES
from tests.helpers import NAN, hour, collect_tuples, write_inputs


@pytest.fixture
def deliver(spark, table, tmp_path):
    """Return a function that appends rows to the inbox and runs a streaming query over all available data."""
    inbox_dir = str(tmp_path / "inbox")

    def append_and_run(table_name: str, writer, rows: list) -> None:
        if rows:
            table(INPUT_SCHEMAS[table_name], rows).coalesce(1).write.mode(
                "append"
            ).parquet(inbox_dir)
        writer(read_inbox(spark, table_name, inbox_dir)).trigger(
            availableNow=True
        ).start().awaitTermination()

    return append_and_run


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but the query fails after writing the batch and before committing it to the checkpoint."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(self, process_batch):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError("power cut")

        return original_foreach_batch(self, process_batch_and_fail)

    def run_with_failure(*args) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            deliver(*args)

    return run_with_failure


def test_upsert_keeps_highest_row_id_regardless_of_arrival_order(
    deliver, deliver_and_crash, store
):
    writer = partial(readings.latest_readings_writer, store=store)
    on_time_rows = [
        (5, 1, 10, 0, hour(0), 5.0),
        (6, 1, 10, 0, hour(1), 6.0),
        (7, 1, 10, 0, hour(30), 7.0),
    ]
    deliver("meter_readings", writer, on_time_rows)
    deliver_and_crash(
        "meter_readings",
        writer,
        [(1, 1, 10, 0, hour(0), 1.0), (9, 2, 10, 0, hour(1), NAN)],
    )
    deliver("meter_readings", writer, [])
    assert collect_tuples(
        readings.read_latest_readings(store),
        "ts",
        "row_id",
        "site_id",
        "meter_reading",
        "deliveries",
    ) == [
        (hour(0), 5, 1, 5.0, 2),
        (hour(1), 9, 2, None, 2),
        (hour(30), 7, 1, 7.0, 1),
    ]


def test_late_reading_writes_only_affected_daily_aggregate(
    spark, deliver, table, store
):
    writer = partial(
        readings.daily_load_writer,
        sites=table(INPUT_SCHEMAS["sites"], SITES),
        store=store,
    )
    deliver(
        "meter_readings",
        writer,
        [(0, 2, 20, 0, hour(0), 2.0), (1, 1, 10, 1, hour(24 * 400), 100.0)],
    )
    invalid_rows = [
        (2, 2, 20, 0, hour(1), NAN),
        (3, 2, 20, 0, hour(1), 0.0),
        (4, 2, 20, 9, hour(1), 1.0),
    ]
    deliver("meter_readings", writer, invalid_rows)
    deliver("meter_readings", writer, [(5, 2, 20, 0, hour(0), 6.0)])
    assert collect_tuples(readings.read_daily_load(store)) == [
        (1, 1, date(2017, 2, 4), 1, 8.33, 8.33),
        (2, 0, date(2016, 1, 1), 2, 4.0, 6.0),
    ]
    assert collect_tuples(
        spark.read.parquet(store.parts("daily_load")[-1]), "day", "reading_count"
    ) == [(date(2016, 1, 1), 1)]


def test_per_batch_io_does_not_grow_with_table_size(
    spark, store, tmp_path, monkeypatch
):
    df = spark.range(38).selectExpr(
        *("id AS row_id", "1L AS site_id", "id AS building_id", "0 AS meter"),
        *("timestamp_ntz'2016-01-01' AS ts", "1D AS meter_reading"),
    )
    df.coalesce(1).write.option("maxRecordsPerFile", 2).parquet(f"{tmp_path}/inbox")
    listed_entries = []
    original_merge = MergedTable.merge
    entry_counts_per_batch = []

    def list_folder_spy(*args) -> list[str]:
        listed_entries.extend(names := list_folder(*args))
        return names

    def merge_spy(*args) -> None:
        listed_entries.clear()
        original_merge(*args)
        entry_counts_per_batch.append(len(listed_entries))

    for module in ("meterlab.storage.store", "meterlab.streaming.merged_table"):
        monkeypatch.setattr(f"{module}.list_folder", list_folder_spy)
    monkeypatch.setattr(MergedTable, "merge", merge_spy)
    latest_df = readings.stream_latest_readings(
        spark, str(tmp_path), store.root, f"{tmp_path}/inbox", batch_files=1
    )
    assert collect_tuples(latest_df, "row_id", "deliveries") == [
        (row_id, 1) for row_id in range(38)
    ]
    assert [
        pq.read_table(part).num_rows for part in store.parts("latest_readings")
    ] == ([2] * 7 + [16]) * 2 + [2] * 3
    assert entry_counts_per_batch == ([0] * 7 + [7]) * 2 + [0] * 3
    assert len(readings.latest_readings_table(store).superseded()) == 14


def test_predictions_are_written_exactly_once_after_crash(
    spark, deliver, deliver_and_crash, table, store, tmp_path
):
    noon = datetime(2017, 1, 1, 12)
    forecast = [
        (site_id, noon, 5.0, None, 1.0, None, 1000.0, 90.0, 2.0) for site_id in (1, 2)
    ]
    tables = {
        "sites": SITES,
        "buildings": BUILDINGS,
        "model_bundles": BUNDLES,
        "weather_forecast": forecast,
    }
    inputs = Inputs(spark, write_inputs(tmp_path / "input", **tables))
    context = build_forecast_context(inputs).stored()
    writer = partial(
        scoring.prediction_writer,
        context=context,
        models=load_model_release(inputs),
        store=store,
    )
    batch_rows = [(1, 20, 0, noon), (2, 99, 0, noon)]
    deliver_and_crash("scoring_rows", writer, batch_rows)
    deliver("scoring_rows", writer, [(3, 20, 0, hour(1, noon))])
    assert collect_tuples(scoring.read_predictions(store)) == [
        (1, 0, pytest.approx(math.expm1(1)), "2.0.0"),
        (2, 0, None, None),
        (3, 0, pytest.approx(math.expm1(2)), "2.0.0"),
    ]
    batch_context = context.narrowed_to(
        table(INPUT_SCHEMAS["scoring_rows"], batch_rows)
    )
    assert collect_tuples(batch_context.weather, "site_id", "ts") == [(2, noon)]


def test_weather_is_accepted_or_quarantined_exactly_once(
    deliver, deliver_and_crash, store
):
    def make_weather_row(
        hour_offset: int, air_temperature: float, wind_speed: float
    ) -> tuple:
        return (
            1,
            hour(hour_offset),
            air_temperature,
            None,
            0.0,
            None,
            1100.0,
            360.0,
            wind_speed,
        )

    writer = partial(weather.range_monitor_writer, store=store)
    deliver_and_crash(
        "weather_history",
        writer,
        [make_weather_row(5, 99.9, -1.0), make_weather_row(6, NAN, 0.0)],
    )
    deliver("weather_history", writer, [make_weather_row(1, -96.0, 3.0)])
    assert collect_tuples(weather.read_accepted(store), "ts") == [(hour(6),)]
    assert collect_tuples(weather.read_quarantine(store), "ts", "broken_measures") == [
        (hour(1), ["air_temperature"]),
        (hour(5), ["air_temperature", "wind_speed"]),
    ]
    assert collect_tuples(weather.read_quality_counts(store))[:2] == [
        (1, "air_temperature", 3, 1, 2, hour(5)),
        (1, "dew_temperature", 3, 0, 0, None),
    ]


def test_scheduled_job_resumes_from_checkpoint(spark, table, store, tmp_path):
    inbox = str(tmp_path / "inbox")
    for row_id in (1, 2):
        table(
            INPUT_SCHEMAS["meter_readings"], [(row_id, 1, 10, 0, hour(0), 5.0)]
        ).write.parquet(f"{inbox}/{row_id}")
        latest_df = readings.stream_latest_readings(
            spark, str(tmp_path), store.root, inbox
        )
        assert collect_tuples(latest_df, "row_id", "deliveries") == [(row_id, row_id)]
