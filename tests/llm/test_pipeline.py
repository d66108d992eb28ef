"""The low-quality documents in this file are synthetic test data."""

import random
from itertools import accumulate

import pytest

from corpus_pipeline import STAGES, encode, run
from meterlab.llm.sentence_pieces import UnigramTokenizer, decode_documents
from meterlab.storage import scratch
from tests.helpers import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, apply_random_edits, generate_text

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def test_pipeline_applies_all_stages_and_removes_intermediate_output(
    spark, documents, table, tmp_path, monkeypatch
):
    rng = random.Random(11)
    texts = [generate_text(rng, 200, 300) for _ in range(320)]
    rows = [
        (i, text, "large" if i >= 120 else f"small{i % 3}")
        for i, text in enumerate(texts)
    ]
    rows += [
        (1000 + i, generate_text(rng, 200).replace(" ", "$$$ "), "small0")
        for i in range(80)
    ]
    rows += [
        (2000, texts[0], "small0"),
        (2001, apply_random_edits(rng, texts[1], 1), "small1"),
    ]
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")
    table(LABEL_SCHEMA, [(i, 1, 0) for i in range(0, 320, 2)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    monkeypatch.setattr(scratch, "shared_folder", lambda _: f"{tmp_path}/shared")
    encoded_df = run(spark, str(tmp_path))
    decoded = dict(
        collect_tuples(decode_documents(encoded_df, UnigramTokenizer.load()))
    )
    assert all(text == texts[doc_id] for doc_id, text in decoded.items())
    # With 4:1:1:1 weights, the large source contributes 22 blocks before an exhausted small source is due its sixth.
    assert set(range(120)) <= set(decoded) and len(decoded) == 120 + 22 * 8
    large_source_counts = accumulate(
        doc_id >= 120 for _, doc_id in collect_tuples(encoded_df, "position", "doc_id")
    )
    assert all(
        abs(count - num_rows * 4 / 7) < 8
        for num_rows, count in enumerate(large_source_counts, 1)
    )
    assert len(list(tmp_path.glob("shared/*/*"))) == 1


def test_encode_preserves_row_order_of_stored_mix(spark, documents, tmp_path):
    rng = random.Random(12)
    doc_ids = rng.sample(range(1_000), 60)
    docs_df = documents(
        [
            (doc_id, generate_text(rng, 5 * position + 1))
            for position, doc_id in enumerate(doc_ids)
        ]
    )
    docs_df.withColumnRenamed("kept", "_metadata").write.option(
        "maxRecordsPerFile", 7
    ).parquet(f"{tmp_path}/mix")
    stored_df = spark.read.parquet(f"{tmp_path}/mix")
    assert [row.doc_id for row in stored_df.collect()] != doc_ids
    assert [
        doc_id
        for _, doc_id in collect_tuples(
            encode(spark, stored_df, str(tmp_path)), "position", "doc_id"
        )
    ] == doc_ids


@pytest.mark.parametrize(
    "stage, kept", list(zip(dict(STAGES).values(), (7, 4, 4, 7, 7)))
)
def test_stages_handle_edge_case_rows_and_empty_input(
    spark, documents, table, tmp_path, stage, kept
):
    table(LABEL_SCHEMA, [(None, 1, 0), (9004, None, None)]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = documents([(*row, None) for row in EDGE_CASE_ROWS])
    result_df = stage(spark, docs_df, str(tmp_path))
    assert result_df.count() == kept
    assert result_df.columns == docs_df.columns or stage is STAGES[-1][1]
    assert stage(spark, documents([]), str(tmp_path)).count() == 0


def test_encode_numbers_non_parquet_documents_in_input_order(spark, table, tmp_path):
    table("doc_id long, text string", [(5, "first"), (2, "second")]).coalesce(
        1
    ).write.json(f"{tmp_path}/lines")
    encoded_df = encode(spark, spark.read.json(f"{tmp_path}/lines"), str(tmp_path))
    assert collect_tuples(encoded_df, "position", "doc_id") == [(0, 5), (1, 2)]
