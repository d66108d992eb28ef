"""All CSV files in these tests are synthetic, and many lines are intentionally malformed."""

import shutil

import pytest
from meterlab.sources.csv_lines import check_conformance, parse_lines, read_lines
from meterlab.sources.schemas import INPUT_SCHEMAS
from tests.helpers import executed_plan, settings, collect_tuples

NOON = "2016-03-01 12:00:00"


@pytest.fixture
def lines(table):
    def make_lines_df(dataset: str, **files: list):
        numbered_lines = (
            (name, dataset, line_no, text)
            for name in files
            for line_no, text in enumerate(files[name], 1)
        )
        return table(
            INPUT_SCHEMAS["csv_lines"],
            [line for line in numbered_lines if line[-1] is not None],
        )

    return make_lines_df


def test_preserves_line_numbers_across_file_splits(spark, tmp_path):
    files = {
        "long.csv": [f"line {i}" if i % 7 else "" for i in range(3000)],
        "short.csv": ["only"],
    }
    for name, file_lines in files.items():
        (tmp_path / name).write_text("\r\n".join(file_lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = collect_tuples(read_lines(spark, str(tmp_path), "meter"))
    assert [row[2:] for row in actual] == [
        line for file_lines in files.values() for line in enumerate(file_lines, 1)
    ]


def test_numbers_lines_in_many_files_without_sorting(spark, tmp_path):
    files = {
        f"{size:02d}.csv": [f"{size},{i}" for i in range(size)] for size in range(70)
    }
    for name, file_lines in files.items():
        (tmp_path / name).write_text("\n".join(file_lines))
    expected = [
        line for file_lines in files.values() for line in enumerate(file_lines, 1)
    ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines_df = read_lines(spark, str(tmp_path), "meter")
    assert [row[2:] for row in collect_tuples(lines_df)] == expected
    plan = executed_plan(lines_df)
    assert "Sort" not in plan and "hashpartitioning" not in plan
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert [
            row[2:] for row in collect_tuples(read_lines(spark, str(tmp_path), "meter"))
        ] == expected


def test_free_text_is_not_trimmed_or_read_as_null(lines):
    records = ['1,1," Hall ""B"", east ",10', "1,2,NA,10", "1,3, ,10", '1,4,"",10']
    parsed_df = parse_lines(
        lines("building", a=["site_id,building_id,primary_use,square_feet", *records]),
        "building",
    )
    assert collect_tuples(parsed_df, "line_no", "status", "primary_use") == [
        (2, "ok", ' Hall "B", east '),
        (3, "ok", "NA"),
        (4, "ok", " "),
        (5, "missing_value", None),
    ]


def test_conformance_check_includes_header_only_files(lines):
    lines_df = lines(
        "meter",
        a=["building_id,Meter,timestamp", "B7,0,", f"NA,0,{NOON}", "B7"],
        bare=["meter"],
    )
    assert collect_tuples(check_conformance(lines_df, "meter")) == [
        ("a", "building_id", True, 1, 1, False),
        ("a", "meter", False, 0, 0, False),
        ("a", "timestamp", True, 1, 0, True),
        ("bare", "building_id", False, 0, 0, False),
        ("bare", "meter", True, 0, 0, True),
        ("bare", "timestamp", False, 0, 0, False),
    ]
