"""Queries that run each operator with its production settings on the tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit, lower, lpad

from airshed.llm import decontamination, packing, quality_rules, sharding, simhash
from airshed.llm.corpus import held_out, read_corpus_table, utf8_or_empty
from airshed.llm.main_text import extract_main_text
from airshed.llm.quality_classifier import score_quality
from airshed.llm.token_files import read_token_files, write_token_files
from airshed.llm.tokens import tokenize
from airshed.llm.toxicity import fit_toxicity
from airshed.llm.url_filter import filter_urls, create_rule_table
from airshed.storage.scratch import create_scratch_folder

SEQUENCE_TOKENS = 2048
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
BENCHMARK_WINDOW_WORDS = 10
N_SHARDS = 8

# URL filter rules as (action, host, path).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the held-out split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~held_out())


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE, split them to fit the sequence length and checksum each piece."""
    pieces = packing.split_into_pieces(
        tokenize(documents, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0),
        SEQUENCE_TOKENS,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all document pieces into as few training sequences as possible."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the corpus through Simple-8b token files and return each document's offset, length and checksum."""
    documents = read_corpus_table(spark, data_dir, "documents")
    folder = create_scratch_folder(spark)
    write_token_files(
        documents, folder, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    documents = read_corpus_table(spark, data_dir, "documents")
    groups = simhash.group_near_duplicates(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling out by one shard."""
    document_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8_or_empty()).cast("long") + 1).alias("size"),
        crc32(utf8_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assignments = sharding.assign_shards(
        document_stats, sharding.equal_weights(N_SHARDS)
    )
    return assignments.withColumn(
        "grown_shard",
        sharding.rendezvous_shard("doc_id", sharding.equal_weights(N_SHARDS + 1)),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed line counts and whether enough text remains to keep it."""
    return quality_rules.apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("clean_text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity after normalising obfuscated words."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return _with_prediction(
        fit_toxicity(documents, read_training_labels(spark, data_dir)).score(documents)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and metadata, and flag whether to keep it."""
    scores = score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        read_training_labels(spark, data_dir),
    )
    return _with_prediction(scores).withColumn("kept", col("predicted") == 1)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with the benchmark, and which items they match."""
    index = decontamination.build_temporary_index(
        read_corpus_table(spark, data_dir, "documents")
    )
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.measure_contamination(
        index, benchmark, BENCHMARK_WINDOW_WORDS
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_repeated_words"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each web page by matching any of its URLs against ``URL_RULES``."""
    return filter_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


QUERIES = {
    query.__name__: query
    for query in (
        url_verdicts,
        page_texts,
        quality_scores,
        rule_verdicts,
        toxicity_scores,
        near_duplicates,
        benchmark_overlap,
        shard_assignment,
        token_file_contents,
        packing_plan,
    )
}


def _with_prediction(scores: DataFrame) -> DataFrame:
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_cols,
    )
