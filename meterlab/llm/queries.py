"""Jobs that run each operator with production settings on the full tables in a folder.

The folder contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each stored as ``<name>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlab.llm.corpus import read_table
from meterlab.llm.exact_dedup import find_exact_duplicates
from meterlab.llm.importance import ImportanceModel, select_labelled_documents, resample
from meterlab.llm.jaccard_join import find_near_duplicates
from meterlab.llm.knn_join import quantize, top_k_inner_products
from meterlab.llm.language_model import score_documents
from meterlab.llm.mixing import compute_capped_weights, schedule_sources
from meterlab.llm.sentence_pieces import UnigramTokenizer, encode_documents
from meterlab.llm.suffix_dedup import remove_repeats
from meterlab.llm.warc import build_page_inventory, read_warc, write_warc
from meterlab.storage.scratch import new_intermediate_path


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep in each group."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 7
    return score_documents(read_table(spark, folder, "documents"), training=fold != 2)


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> ImportanceModel:
    """Fit an importance model that weights text by similarity to the ``docs`` labelled high quality and not toxic."""
    target_labels = labels.filter(
        (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    )
    return ImportanceModel.fit(select_labelled_documents(docs, target_labels), docs)


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Compute importance weights against the high-quality documents, and sample the documents to keep."""
    docs = read_table(spark, folder, "documents")
    return resample(docs, fit_quality_model(docs, read_table(spark, folder, "labels")))


def archived_pages(
    spark: SparkSession, folder: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and return an inventory of their contents."""
    archive_dir = archive_dir or new_intermediate_path(spark)
    write_warc(read_table(spark, folder, "pages"), archive_dir)
    return build_page_inventory(read_warc(spark, archive_dir).records)


def encoded_documents(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece tokens, and verify that they decode to the original text."""
    return encode_documents(
        read_table(spark, folder, "documents"),
        UnigramTokenizer.load(model_path),
        verify=True,
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of at least 50 bytes that appear in an earlier document, and hash the remaining text."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top five other vectors by inner product for every 50th embedding, after quantizing to steps of 1/256."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(F.col("embedding"), 256).alias("vector")
    )
    return top_k_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def source_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a position in the mix, with source weights capped at twice the mean source size."""
    docs = read_table(spark, folder, "documents")
    return schedule_sources(docs, compute_capped_weights(docs))


JOBS = (
    exact_duplicates,
    near_duplicates,
    language_model_scores,
    quality_sample,
    archived_pages,
    encoded_documents,
    repeated_passages,
    nearest_embeddings,
    source_schedule,
)
