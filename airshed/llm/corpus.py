"""Corpus table readers and transformations shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, struct, xxhash64

from airshed.operators.joins import join_lookup
from airshed.session import configure
from airshed.storage.scratch import materialise

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_for_text(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark settings and use small Arrow batches unless a size is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "6m")
    return configure(spark)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``pages`` from ``<data_dir>/<name>.parquet``."""
    return configure_for_text(spark).read.parquet(f"{data_dir}/{name}.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias(column)


def utf8_or_empty(column: str = "text") -> Column:
    """Encode a text column as UTF-8, replacing null with empty bytes."""
    return text_or_empty(column).cast("binary").alias(column)


def held_out() -> Column:
    """Check whether a document is in the 20% holdout set reserved for model evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def sample_labels(labels: DataFrame, column: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` documents by id hash, returning ``doc_id`` and a 0/1 ``label``.

    Rows with a null id or label are dropped. Conflicting labels for a document resolve to 1.
    """
    non_null = labels.select(
        doc_id(), (col(column).cast("int") > 0).cast("int").alias("label")
    ).dropna()
    deduplicated = non_null.groupBy("doc_id").agg(F.max("label").alias("label"))
    return materialise(
        deduplicated.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    )


def drop_documents(documents: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop every document whose ``doc_id`` is in ``excluded``, using a null-safe anti join."""
    rows = documents.select(
        doc_id(), xxhash64("text").alias("text_hash"), struct("*").alias("document")
    )
    ids = materialise(excluded.select(doc_id()))
    return join_lookup(
        rows, ids, ["doc_id"], ["text_hash"], "left_anti", nulls_match=True
    ).select("document.*")
