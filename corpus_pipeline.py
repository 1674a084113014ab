"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Cheap filters run first, deduplication runs on the cleaned
texts, and benchmark decontamination runs on exactly the texts that will be used for training.

Every stage reads full texts of any length, treats null text as empty and returns no rows for empty input. The
four filters preserve all columns, regardless of their names or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.llm import (
    decontamination,
    packing,
    quality_classifier,
    quality_rules,
    queries,
    simhash,
)
from airshed.llm.corpus import configure_for_text, read_corpus_table
from airshed.storage.scratch import materialise


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier. Duplicate rows are kept or dropped together."""
    return quality_classifier.filter_by_quality(
        docs, queries.read_training_labels(spark, sf_dir)
    )


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that violate a quality rule, and drop documents that the rules reject, such as empty ones."""
    configure_for_text(spark)
    return quality_rules.clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, and one copy of any duplicate rows."""
    configure_for_text(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, along with any rows that share their id."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.decontaminate(
        docs, benchmark_df, queries.BENCHMARK_WINDOW_WORDS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every token chunk of every row to a sequence. An empty text yields one chunk with only the EOS token.

    The last column holds the chunk's token ids, for ``packing.assemble_sequences``.
    """
    configure_for_text(spark)
    packed_df = packing.pack_pieces(
        queries.build_training_pieces(docs), queries.SEQUENCE_TOKENS
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("quality_rules", clean_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materialising intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
