import atexit
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from meterlab.plans import preparation
from meterlab.session import run_concurrently
from meterlab.storage.files import exists
from meterlab.storage.scratch import (
    discarding_intermediates,
    materialize,
    shared_folder,
)
from tests.helpers import assert_same_rows, expected, settings, collect_tuples


def test_failed_write_preserves_previous_version(spark, store):
    store.write("numbers", spark.range(3))
    with pytest.raises(Exception, match="disk on fire"):
        store.write(
            "numbers",
            spark.range(9).selectExpr(
                "if(id < 8, id, raise_error('disk on fire')) AS id"
            ),
        )
    assert store.read("numbers").count() == 3
    store.write("numbers", spark.range(5))
    assert store.read("numbers").count() == 5


def test_write_preserves_unrelated_files_in_output_dir(spark, store):
    unrelated_file = Path(store.root) / "numbers" / "note.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("keep me")
    for _ in range(2):
        store.write("numbers", spark.range(3))
    assert unrelated_file.read_text() == "keep me"


def test_empty_partitioned_table_preserves_columns(spark, store):
    store.write(
        "numbers", spark.range(0).selectExpr("id", "id AS part"), partition_by=["part"]
    )
    assert store.read("numbers").columns == ["id", "part"]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="numbers"):
        store.read("numbers")


def test_append_is_idempotent_per_part(spark, store):
    assert store.read_parts("log", "id bigint").isEmpty()
    for part, value in (("first", 1), ("second", 2), ("first", 3)):
        store.append("log", part, spark.range(value, value + 1))
    assert collect_tuples(store.read_parts("log", "id bigint")) == [(1,), (2,)]


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = shared_folder(spark).removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


def test_cleanup_deletes_only_intermediates_created_in_scope(spark, store):
    outer_df = materialize(spark.range(1))
    with discarding_intermediates():
        (scoped_df,) = run_concurrently(spark, lambda: materialize(spark.range(2)))
        stored_df = store.write("kept", scoped_df)
    assert not any(exists(spark, path) for path in scoped_df.inputFiles())
    assert (outer_df.count(), stored_df.count()) == (1, 2)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_only_auto_created_local_dir_is_removed_at_exit(tmp_path, monkeypatch):
    dirs, exit_hooks = [None], []
    monkeypatch.setattr(
        atexit,
        "register",
        lambda *args, **kwargs: exit_hooks.append(partial(*args, **kwargs)),
    )
    spark_context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    configured_dir, temp_dir = (
        Path(shared_folder(SimpleNamespace(conf=conf, sparkContext=spark_context)))
        for conf in ({"spark.checkpoint.dir": str(tmp_path)}, {})
    )
    assert temp_dir.exists()
    for hook in exit_hooks:
        hook()
    assert configured_dir.exists() and not temp_dir.exists()


def test_restart_resumes_from_interrupted_stage(spark, tiny_data, store, monkeypatch):
    def interrupt(buildings):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(preparation, "repair_buildings", interrupt)
        preparation.run_stages(spark, tiny_data, store.root)
    assert (Path(store.root) / "cleaned").exists() and not store.has("cleaned")

    assert preparation.run_stages(spark, tiny_data, store.root) == [
        "cleaned",
        "featurized",
    ]
    assert preparation.run_stages(spark, tiny_data, store.root) == []
    expected_table = expected(tiny_data, "training_table_build")
    stored_df = preparation.get_stage_store(store, "featurized").read("training")
    assert_same_rows(
        stored_df.select(expected_table.column_names).toArrow(), expected_table
    )


def test_partitioned_write_does_not_sort(spark, store):
    df = spark.range(100).selectExpr("id AS unsorted_id", "id % 4 AS meter")
    stored_df = store.write("parted", df, partition_by=["meter"])
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "unsorted_id" in plan and "WriteFiles" in plan and "Sort" not in plan
    assert collect_tuples(stored_df) == collect_tuples(df)
    # The config stays set because a write in another thread may still depend on it.
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "8"


def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, store):
    def write_and_get_codec(df) -> str:
        store.write("numbers", df.coalesce(1))
        [parquet_file] = Path(store.path("numbers")).glob("*.parquet")
        return pq.read_metadata(parquet_file).row_group(0).column(0).compression

    session = spark.newSession()
    assert write_and_get_codec(session.range(3)) == "ZSTD"
    with settings(session, {"spark.sql.parquet.compression.codec": "gzip"}):
        assert write_and_get_codec(session.range(3)) == "GZIP"
