"""Predefined corpus queries. Each takes a session and a directory of Parquet tables, and processes a full table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, sha2, size

from spatewatch.llm.columns import in_fold
from spatewatch.llm.language_model import score_corpus
from spatewatch.llm.mixing import plan_mix, round_robin_weights
from spatewatch.llm.near_duplicates import find_near_duplicate_groups
from spatewatch.llm.quality_ranking import (
    Ranker,
    fit_ranker_from_labels,
    with_quality_scores,
)
from spatewatch.llm.quality_rules import evaluate_quality_rules
from spatewatch.llm.streaming_bpe import with_round_trip
from spatewatch.llm.subwords import SubwordTokenizer
from spatewatch.llm.tables import repartition_if_small
from spatewatch.llm.token_counts import with_token_counts
from spatewatch.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from spatewatch.llm.vector_duplicates import near_duplicate_vectors
from spatewatch.llm.vocabulary import tokenizer_file
from spatewatch.llm.warc import ArchiveLayout, read_archive, write_archive
from spatewatch.workspace import make_temp_path

COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_TOKENIZER = "word_bpe_49k.json"
SCORING_TOKENIZER = "byte_bpe_multi_50k.tiktoken"

CONTEXT_TOKENS = 1024

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)

# WARC records require a date, but the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_default_ranker(spark: SparkSession, data_dir: str) -> Ranker:
    """Train the quality ranker on the labelled documents, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold("doc_id", 5, 0))
    return fit_ranker_from_labels(read_table(spark, data_dir, "documents"), labels)


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with 1.5x the word count, round-robin source weights of 5, 2 and 1, and at most two copies."""
    return plan_mix(docs, round_robin_weights([5, 2, 1]), volume=1.5, most_copies=2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under attention and unigram models, holding out one of seven folds."""
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", in_fold("doc_id", 7, 2)
    )
    return score_corpus(
        docs, ~col("held_out"), SubwordTokenizer(tokenizer_file(SCORING_TOKENIZER))
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the longest matching rule, falling back to host reputation."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with the pairwise ranker and flag the documents held out from training."""
    scored = with_quality_scores(
        _read_documents(spark, data_dir), train_default_ranker(spark, data_dir)
    )
    return scored.select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "score", "predicted"
    )


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return find_near_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id", "group_id", "kept"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts = with_token_counts(
        _read_documents(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    plan = standard_mix(_read_documents(spark, data_dir, "source"))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the weighted vote of the quality rules."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    results = evaluate_quality_rules(_read_documents(spark, data_dir))
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality_probability"
    )


def duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93 and return each one's degree and connected component."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded text."""
    return with_round_trip(
        _read_documents(spark, data_dir), tokenizer_file(ENCODING_TOKENIZER)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared directory, read it back, and return the record metadata."""
    path = make_temp_path(spark, "warc")
    write_archive(
        read_table(spark, data_dir, "pages"), path, ArchiveLayout(UNKNOWN_CAPTURE_TIME)
    )
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _read_documents(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents")).select(
        "doc_id", "text", *extra_cols
    )
