import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from meterlab.llm.corpus import read_table
from meterlab.llm.mixing import (
    compute_capped_weights,
    mix_sources,
    schedule_period,
    schedule_sources,
)
from meterlab.llm.queries import source_schedule
from tests.helpers import executed_plan, settings, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS


def earliest_deadline_first(weights: list[int], num_slots: int) -> list[int]:
    shares = [Fraction(weight, sum(weights)) for weight in weights]
    slot_counts = Counter()
    order = []
    for slot in range(num_slots):
        eligible_lanes = [
            lane
            for lane, share in enumerate(shares)
            if math.floor(slot_counts[lane] / share) <= slot
        ]
        order.append(
            min(
                eligible_lanes,
                key=lambda lane: math.ceil((slot_counts[lane] + 1) / shares[lane]),
            )
        )
        slot_counts[order[-1]] += 1
        assert all(
            abs(slot_counts[lane] - share * (slot + 1)) < 1
            for lane, share in enumerate(shares)
        )
    return order


def make_rows_by_source(sizes: dict) -> list[tuple]:
    return [(i, "text", source) for i, source in enumerate(Counter(sizes).elements())]


@pytest.mark.parametrize(
    "weights", [[1], [20, 1, 1, 1, 1, 1, 1], [7, 11, 13, 2], [600, 399, 1]]
)
def test_schedule_period_matches_earliest_deadline_first(spark, weights):
    lanes = [
        lane
        for _, lane in collect_tuples(schedule_period(spark, weights), "slot", "lane")
    ]
    assert lanes == earliest_deadline_first(weights, sum(weights))


@pytest.mark.parametrize(
    "weights",
    [
        [1, 997, 1_499, 601],
        [3, 11, 13, 17, 29, 401, 977, 1_709],
        [3 * 10**17 + 1, 10**17 + 3, 7 * 10**15, 10**14],
    ],
)
def test_chunked_long_period_matches_sequential_schedule(spark, weights):
    assignments = collect_tuples(schedule_period(spark, weights, 3_000), "slot", "lane")
    assert assignments == list(enumerate(earliest_deadline_first(weights, 3_000)))


def test_mix_follows_weights_until_a_source_is_exhausted(documents):
    docs_df = documents(make_rows_by_source({"a": 900, "b": 61, "c": 200}))
    weights = {"a": 50, "b": 20, "c": 30, "absent": 10}
    schedule = (
        schedule_sources(docs_df, weights, block_rows=3)
        .toPandas()
        .sort_values("position")
    )
    assert schedule["position"].is_unique and len(schedule) == 1_161
    assert (schedule["release"] <= schedule["slot"]).all() and (
        schedule["slot"] < schedule["deadline"]
    ).all()
    mixed = schedule[schedule["in_mix"]]
    expected = ["abc"[lane] for lane in earliest_deadline_first([5, 2, 3], 200)]
    cutoff_slot = [slot for slot, source in enumerate(expected) if source == "b"][21]
    assert mixed.groupby("slot")["source"].first().to_dict() == dict(
        enumerate(expected[:cutoff_slot])
    )
    assert [
        row.doc_id for row in mix_sources(docs_df.repartition(5), weights, 3).collect()
    ] == mixed["doc_id"].tolist()


def test_pools_null_and_unlisted_sources_and_preserves_edge_case_rows(documents):
    docs_df = documents(
        [
            *((*row, "named") for row in EDGE_CASE_ROWS),
            *make_rows_by_source({None: 4, "other": 3}),
        ]
    )
    mixed_df = mix_sources(docs_df, {"named": 1, None: 1}, block_rows=1)
    assert mixed_df.columns == docs_df.columns and collect_tuples(
        mixed_df
    ) == collect_tuples(docs_df)
    unweighted_df = schedule_sources(docs_df, {"named": 1}).where(
        "source IS DISTINCT FROM 'named'"
    )
    assert set(collect_tuples(unweighted_df, "block", "slot", "in_mix")) == {
        (None, None, False)
    }


def test_capped_weights_limit_dominant_source_and_pool_small_sources(documents):
    sizes = {"huge": 700, "a": 100, "b": 100} | {f"tiny{i}": 1 for i in range(100)}
    # The cap is 20 rows (twice the mean size of the 103 sources); all 100 pooled rows count toward the pool's weight.
    assert compute_capped_weights(documents(make_rows_by_source(sizes)), period=80) == {
        "huge": 20,
        "a": 20,
        "b": 20,
        None: 100,
    }


def test_long_tail_sources_are_not_capped_as_a_group(documents):
    docs_df = documents(
        make_rows_by_source(
            {f"large{i}": 100 for i in range(10)}
            | {f"tail{i}": 1 for i in range(2_970)}
        )
    )
    counts = Counter(
        row.source
        for row in schedule_sources(docs_df, compute_capped_weights(docs_df), 1)
        .where("in_mix")
        .collect()
    )
    assert all(counts[f"tail{i}"] == 1 for i in range(2_970)) and all(
        counts[f"large{i}"] == 3 for i in range(10)
    )


def test_pooled_sources_have_individual_caps_and_deadlines(documents):
    sizes = {"huge": 300, None: 97, "": 3} | {f"tail{i}": 1 + i % 7 for i in range(49)}
    docs_df = documents(make_rows_by_source(sizes))
    capped_sizes = {source: min(size, 23) for source, size in sizes.items()}
    weights = compute_capped_weights(docs_df, period=5)
    assert list(weights) == [None]
    counts, deadlines = Counter(), []
    for row in mix_sources(docs_df, weights).collect():
        counts[row.source] += 1
        deadlines.append(Fraction(counts[row.source], capped_sizes[row.source]))
    assert counts == capped_sizes and deadlines == sorted(deadlines)


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 5_003, "b": 5_003, None: 3},
        {"a": 1_500, "b": 1_500, "rare": 1},
        {f"even{i}": 95 + i % 2 * 10 for i in range(101)},
    ],
)
def test_sources_under_the_cap_keep_every_document(documents, sizes):
    docs_df = documents(make_rows_by_source(sizes))
    weights = compute_capped_weights(docs_df)
    schedule = schedule_sources(docs_df, weights).toPandas().sort_values("position")
    assert (
        len(schedule) == sum(sizes.values())
        and schedule["in_mix"].all()
        and schedule["position"].is_unique
    )
    assert (schedule["release"] <= schedule["slot"]).all() and (
        schedule["slot"] < schedule["deadline"]
    ).all()
    assert [row.doc_id for row in mix_sources(docs_df, weights).collect()] == schedule[
        "doc_id"
    ].tolist()


def test_sources_with_shares_near_two_slots_keep_every_document(documents):
    docs_df = documents(
        make_rows_by_source({f"even{i}": 95 + i % 2 * 10 for i in range(10)})
    )
    assert (
        mix_sources(docs_df, compute_capped_weights(docs_df, period=20)).count()
        == 1_000
    )


def test_long_period_shuffles_text_once_and_preserves_duplicate_ids(spark, documents):
    docs_df = documents(
        [
            *make_rows_by_source({"a": 5_003, "b": 4_000}),
            *[(None, "no id", "b")] * 1_500,
            *[(7, "again", None)] * 3,
        ]
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        mixed_df = mix_sources(docs_df, compute_capped_weights(docs_df))
        # Expect one shuffle for the document text and one for the positions.
        assert len(re.findall(r"(?<!Broadcast)Exchange", executed_plan(mixed_df))) == 2
        assert Counter(mixed_df.collect()) == Counter(docs_df.collect())


def test_handles_empty_input_and_rejects_fractional_weights(documents):
    assert (
        mix_sources(documents([]), compute_capped_weights(documents([]))).count() == 0
    )
    with pytest.raises(ValueError, match="whole numbers"):
        mix_sources(documents([]), {"a": 0.5})


def test_source_schedule_avoids_python_udfs_and_prunes_text_column(spark, sample_data):
    schedule_df = source_schedule(spark, sample_data)
    assert not re.search(r"Python|Pandas|Arrow|text[#:]", executed_plan(schedule_df))
    assert schedule_df.where("in_mix").count() > 0.9 * schedule_df.count()


# With broadcasting disabled, joining to the ranges adds a shuffle on each side.
@pytest.mark.parametrize("threshold, shuffles", [("10m", 1), ("-1", 3)])
def test_shuffles_text_once_into_balanced_partitions_in_schedule_order(
    spark, sample_data, threshold, shuffles
):
    docs_df = read_table(spark, sample_data, "documents")
    weights = {"src0": 2, "src1": 1, None: 30}
    expected = [
        row.doc_id
        for row in schedule_sources(docs_df, weights, 2)
        .where("in_mix")
        .orderBy("position")
        .collect()
    ]
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": threshold,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        mixed_df = mix_sources(docs_df, weights, 2, part_rows=40)
        assert (
            len(re.findall(r"(?<!Broadcast)Exchange", executed_plan(mixed_df)))
            == shuffles
        )
        rows = mixed_df.select("doc_id", F.spark_partition_id().alias("part")).collect()
    assert [row.doc_id for row in rows] == expected
    partition_sizes = Counter(row.part for row in rows).values()
    assert 36 <= min(partition_sizes) and max(partition_sizes) <= 40


def test_duplicate_ids_spanning_mix_cutoff_are_counted_individually(documents):
    docs_df = documents(
        [
            *make_rows_by_source({"a": 6}),
            *[(7, "again", "b")] * 10,
            *[(None, "no id", "b")] * 10,
        ]
    )
    mixed_df = mix_sources(docs_df, {"a": 1, "b": 2}, block_rows=1, part_rows=4)
    scheduled_df = schedule_sources(docs_df, {"a": 1, "b": 2}, block_rows=1).where(
        "in_mix"
    )
    assert collect_tuples(mixed_df, "doc_id", "source") == collect_tuples(
        scheduled_df, "doc_id", "source"
    )
    assert Counter(row.source for row in mixed_df.collect()) == {"a": 6, "b": 13}


def test_ranges_for_many_sources_fit_small_broadcast_threshold(spark, documents):
    docs_df = documents(make_rows_by_source(dict.fromkeys("abcdefgh", 1_500)))
    weights = dict.fromkeys("abcdefgh", 1)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "32k",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        mixed_df = mix_sources(docs_df, weights)
        assert len(re.findall(r"(?<!Broadcast)Exchange", executed_plan(mixed_df))) == 1
        assert sorted(row.doc_id for row in mixed_df.collect()) == list(range(12_000))
