"""Convert raw documents to token ids: quality filtering, exact and near deduplication, mixing and encoding.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Null text is treated as
empty, long text is not truncated, rows with a null id or source are filtered like any other row,
and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from meterlab.llm.corpus import read_table, write_order_index
from meterlab.llm.exact_dedup import drop_exact_duplicates
from meterlab.llm.importance import filter_resampled
from meterlab.llm.jaccard_join import drop_near_duplicates
from meterlab.llm.mixing import compute_capped_weights, mix_sources
from meterlab.llm.queries import fit_quality_model
from meterlab.llm.sentence_pieces import UnigramTokenizer, encode_documents
from meterlab.llm.workspace import Workspace
from meterlab.storage.scratch import discarding_intermediates, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by importance resampling, targeting those labelled as high quality."""
    return filter_resampled(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, ignoring whitespace. Keep the longest document, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by five-word shingle similarity, keeping the row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, capping each source's weight at twice the average and dropping the excess rows."""
    return mix_sources(docs, compute_capped_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as SentencePiece ids and verify the round trip. ``position`` gives the order in the mix."""
    return encode_documents(
        docs, UnigramTokenizer.load(), verify=True, order=write_order_index(docs)
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_copies),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in upstream_stages:
            with discarding_intermediates():
                output_df = workspace.store(stage(spark, docs, sf_dir))
            workspace.discard(docs)
            docs = output_df
        return materialize(final_stage(spark, docs, sf_dir))
