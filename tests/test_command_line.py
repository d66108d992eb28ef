import re
from pathlib import Path

import pytest

from meterlab.__main__ import build_parser, main
from meterlab.catalog import JOBS


def test_every_job_appears_in_help_and_has_a_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
    assert all(job.__doc__ for job in JOBS.values())


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)


def test_rejects_option_from_another_job(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            ["null_profile", "--input", "anywhere", "--count", "2"]
        )
    assert "--count" in capsys.readouterr().err


def test_passes_options_to_job(spark, tiny_data, tmp_path):
    main(
        [
            "readings_head_and_tail",
            "--input",
            tiny_data,
            "--result",
            str(tmp_path / "result"),
            "--count",
            "5",
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 10


def test_passes_history_period_to_job(spark, tiny_data, capsys):
    main(
        [
            "weather_hourly_grid",
            "--input",
            tiny_data,
            "--history",
            "2016-01-05",
            "2016-01-05T02:00",
        ]
    )
    assert capsys.readouterr().out.count("2016-01-05") == 2 * 3
