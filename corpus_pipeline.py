"""Corpus pipeline from raw documents to training tokens: quality filtering, deduplication, mixing and encoding.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names.
All columns are nullable, texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from spatewatch.llm.mixing import apply_mix
from spatewatch.llm.near_duplicates import drop_near_duplicates
from spatewatch.llm.quality_ranking import filter_by_quality
from spatewatch.llm.quality_rules import keep_by_rules
from spatewatch.llm.queries import (
    ENCODING_TOKENIZER,
    read_table,
    standard_mix,
    train_default_ranker,
)
from spatewatch.llm.streaming_bpe import with_round_trip
from spatewatch.llm.tables import repartition_if_small, store
from spatewatch.llm.vocabulary import tokenizer_file


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, repetitive, or rated low quality by the rules' weighted vote.

    Null and empty texts count as too short. Duplicate rows are all kept or all dropped.
    """
    return keep_by_rules(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out the lowest quantile of documents using a pairwise ranking model.

    The ranker is trained on the original labelled data because rule filtering leaves few negatives in ``docs``.
    Null text is ranked as empty. Duplicate rows are all kept or all dropped, and ties at the cutoff are kept.
    """
    return filter_by_quality(docs, train_default_ranker(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each cluster of exact and near duplicates.

    Identical rows collapse to one, null IDs sort last, and null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target proportion. Upsampling produces duplicate rows.

    Null is treated as a separate source, null and empty texts have zero weight, and duplicate rows each count.
    """
    return apply_mix(docs, standard_mix(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``, token count and a SHA-256 hash of the decoded text.

    Null and empty texts produce no tokens, and duplicate rows are kept. Existing ``token_ids``, ``n_tokens``,
    ``decoded`` and ``decoded_sha256`` columns are overwritten or dropped.
    """
    encoded_df = with_round_trip(docs, tokenizer_file(ENCODING_TOKENIZER))
    derived_columns = {
        "n_tokens": size("token_ids").cast("long"),
        "decoded_sha256": sha2("decoded", 256),
    }
    return encoded_df.withColumns(derived_columns).drop("text", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_documents),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
