import pytest

from meterlab.frames import create_small_df

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "block",
    "node",
    "kept",
    "position",
    "slot",
    "names",
    "training",
    "count",
    "a.b",
)


@pytest.fixture
def documents(spark):
    """Return a factory that builds a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples.

    The DataFrame also includes ``CONFLICTING_COLUMNS`` to expose column name collisions.
    """
    schema = "doc_id long, text string, source string, " + ", ".join(
        f"`{name}` string" for name in CONFLICTING_COLUMNS
    )
    return lambda rows: create_small_df(
        spark, [(*row, "web")[:3] + CONFLICTING_COLUMNS for row in rows], schema
    ).coalesce(3)
