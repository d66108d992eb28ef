import re

import pytest
from pyspark.sql import functions as F

from meterlab.llm.bloom import MAX_WORDS, BloomFilter
from meterlab.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from meterlab.llm.queries import exact_duplicates
from tests.helpers import assert_same_rows, executed_plan, settings, collect_tuples
from tests.llm.corpus import NO_BROADCAST_CONF, EDGE_CASE_ROWS, run_sql_specification

ROWS = [
    (1, "ab c"),
    (2, "a b\tc"),
    (3, "a\x0bb\rc"),
    (None, "a b c"),
    (4, "Ab c"),
    (5, "ab c"),
    *EDGE_CASE_ROWS,
]


@pytest.mark.parametrize("conf, words", [({}, MAX_WORDS), (NO_BROADCAST_CONF, 1)])
def test_keeps_longest_duplicate_and_breaks_ties_by_lowest_id(
    spark, documents, conf, words
):
    with settings(spark, conf):
        actual = collect_tuples(
            find_exact_duplicates(documents(ROWS), words).drop("text_sha256")
        )
    assert actual == [
        (None, None, 1, True),
        (None, 2, 4, False),
        (-9005, -9005, 1, True),
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (9001, 9003, 3, False),
        (9002, 9003, 3, False),
        (9003, 9003, 3, True),
        (9004, 9004, 2, True),
        (9004, 9004, 2, True),
    ]


def test_dedup_keeps_one_row_per_group_and_compares_full_text(documents):
    long_text = "word " * 400_000
    docs = documents(
        [*ROWS, (6, long_text + "x"), (7, long_text + "y"), (8, long_text + " x")]
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [row[0] for row in collect_tuples(deduplicated_df, "doc_id")] == [
        None,
        -9005,
        2,
        4,
        5,
        7,
        8,
        9003,
        9004,
    ]
    assert re.search(r"WindowGroupLimit.*Partial", executed_plan(deduplicated_df))


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    key = (
        F.when(F.col("id") < 10_000, -1)
        .when(F.col("id") < 12_000, F.floor(F.col("id") / 2))
        .otherwise(F.col("id"))
    )
    df = spark.range(30_000).withColumn("key", key)
    candidates_df, unique_df = BloomFilter.of_repeated_keys(df).split(df)
    assert candidates_df.where("id < 12000").count() == 12_000
    assert unique_df.count() == 30_000 - candidates_df.count() > 0.97 * 18_000
    assert "Exchange hashpartitioning" not in executed_plan(unique_df)
    assert BloomFilter.of_keys(df, max_words=64).words.count() == 64


def test_handles_empty_input(documents):
    assert (
        find_exact_duplicates(documents([])).count()
        == drop_exact_duplicates(documents([])).count()
        == 0
    )


def test_exact_duplicates_matches_sql_specification_without_python_udfs(
    spark, sample_data
):
    result = exact_duplicates(spark, sample_data)
    assert not re.search("Python|Pandas|Arrow", executed_plan(result))
    assert_same_rows(
        result.toArrow(), run_sql_specification(sample_data, "exact_duplicates")
    )
