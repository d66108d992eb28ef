import pytest

from meterlab.catalog import JOBS
from meterlab.plans.quality import input_range_report
from tests.helpers import write_inputs


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("input_range_report", 16),
        ("duplicate_key_report", 5),
        ("null_profile", 30),
        ("column_summary", 11),
        ("missing_hours", 2),
        ("outlier_fences", 3),
        ("approx_outlier_fences", 1),
        ("new_building_readings", 1),
        ("building_correlations", 3),
        ("duplicate_features", 190),
    ],
)
def test_reports_return_expected_row_count_for_empty_inputs(
    spark, tmp_path, name, rows
):
    assert len(JOBS[name](spark, write_inputs(tmp_path)).collect()) == rows
