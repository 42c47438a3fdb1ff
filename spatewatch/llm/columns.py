"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    exp,
    isnull,
    lit,
    struct,
    xxhash64,
)

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a key that distinguishes rows even with null or duplicate ids. Rows with equal keys are interchangeable."""
    hash_inputs = [expr for name in content_cols for expr in (isnull(name), col(name))]
    return struct(col(id_col).alias("id"), xxhash64(*hash_inputs).alias("content"))


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col(id_col).cast("string")) % num_folds).eqNullSafe(fold)


def logistic(log_odds: Column) -> Column:
    return 1.0 / (1.0 + exp(-log_odds))
