import pytest

from meterlab.llm import __main__ as command_line
from meterlab.llm.corpus import read_table
from meterlab.llm.queries import JOBS
from meterlab.llm.warc import read_warc


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


def test_job_writes_result_and_retains_requested_archives(
    spark, tiny_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "local_session", lambda: spark)
    result_dir = f"{tmp_path}/result"
    archive_dir = f"{tmp_path}/archives"
    command_line.main(
        [
            "archived_pages",
            "--input",
            tiny_data,
            "--result",
            result_dir,
            "--archive-dir",
            archive_dir,
        ]
    )
    page_count = read_table(spark, tiny_data, "pages").count()
    assert (
        spark.read.parquet(result_dir).count()
        == read_warc(spark, archive_dir).records.count()
        == page_count
    )
