"""Synthetic text and reference implementations for testing the operators."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meterlab.specifications import render_specification

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (
        None,
        "a text without any id, which is long enough to hold a whole window of bytes",
    ),
    (9004, "a row that was delivered twice, and is long enough to hold a whole window"),
    (9004, "a row that was delivered twice, and is long enough to hold a whole window"),
    (-9005, "Ünïcödé 🙂 ▁ \x00 wörds and\x0bBREAKS"),
]


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{int(vocab_size ** rng.random())}" for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_document_rows(input_dir: str) -> list[tuple]:
    table = pq.read_table(f"{input_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql_specification(input_dir: str, job_name: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "embeddings"):
            connection.read_parquet(f"{input_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(render_specification(job_name)))
