"""Fuzzy matching of misspelt names to known names by edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    greatest,
    length,
    levenshtein,
    lit,
    lower,
    sequence,
    struct,
)

from spatewatch.operators.joins import materialize_and_broadcast_if_small


def fuzzy_match_names(
    names_df: DataFrame, known_names_df: DataFrame, max_edits: int
) -> DataFrame:
    """Return a ``suggestion`` and ``edit_distance`` for each ``province`` within ``max_edits`` of a known name.

    Matching is case-insensitive, and ties go to the known name that sorts first. To avoid a cross join,
    each known name is split into ``max_edits + 1`` segments. After ``max_edits`` edits, at least one
    segment is unchanged and shifted by at most that many characters (Li et al., "Pass-Join", 2011),
    so joining on the segments misses no match.
    """
    num_segments = max_edits + 1
    segment_numbers = explode(sequence(lit(0), lit(num_segments - 1)))
    offsets = explode(sequence(lit(-max_edits), lit(max_edits)))

    def extract_segment(text_col: str, shift: Column) -> Column:
        start, end = (
            expr(f"int(known_length * (piece_no + {step}) DIV {num_segments})")
            for step in (0, 1)
        )
        return col(text_col).substr(greatest(start + shift, lit(0)) + 1, end - start)

    index_df = (
        known_names_df.select(
            col("province").alias("suggestion"), lower("province").alias("known_text")
        )
        .withColumn("known_length", length("known_text"))
        .withColumn("piece_no", segment_numbers)
        .withColumn("piece", extract_segment("known_text", lit(0)))
    )
    probes_df = (
        names_df.select(
            "province", lower("province").alias("text"), offsets.alias("growth")
        )
        .withColumn("known_length", length("text") + col("growth"))
        .withColumn("piece_no", segment_numbers)
        .withColumn("shift", offsets)
        .withColumn("piece", extract_segment("text", col("shift")))
    )
    return (
        probes_df.join(
            materialize_and_broadcast_if_small(index_df),
            ["known_length", "piece_no", "piece"],
        )
        .withColumn("edit_distance", levenshtein("text", "known_text"))
        .filter(col("edit_distance") <= max_edits)
        .groupBy("province")
        .agg(F.min(struct("edit_distance", "suggestion")).alias("best"))
        .select("province", "best.suggestion", "best.edit_distance")
    )
