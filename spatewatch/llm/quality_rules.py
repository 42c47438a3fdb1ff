"""Quality filtering with weak supervision: rules vote or abstain, and a label model weights their votes.

Text statistics are computed per row using only Spark built-in functions, so words are never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from spatewatch.llm.columns import WORD, row_key, text_or_empty
from spatewatch.llm.label_model import ABSTAIN, GOOD, POOR, fit_label_model
from spatewatch.llm.tables import repeat_rows
from spatewatch.operators.columns import alias_columns
from spatewatch.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# The most common function words of each language.
FUNCTION_WORDS = {
    "en": "the be to of and a in that have it for not on with as is was",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein",
    "es": "de la que el en y a los del se las por un para con no una",
    "fr": "de la le et les des en un du une que est pour qui dans par",
}


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates over the ``compute_text_stats`` columns. The rule abstains if neither matches."""

    name: str
    good: str
    poor: str

    def vote(self) -> Column:
        return (
            when(expr(self.poor), POOR).when(expr(self.good), GOOD).otherwise(ABSTAIN)
        )


# Based on Rae et al. (2021) and Raffel et al. (2020), with an abstention margin around each threshold.
RULES = (
    Rule("symbols", "n_symbols < 0.03 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters > 0.88 * word_chars", "n_letters < 0.75 * word_chars"),
    Rule(
        "real_words",
        "n_letterless_words < 0.1 * n_words",
        "n_letterless_words > 0.2 * n_words",
    ),
    Rule("capitals", "n_capitals < 0.15 * n_letters", "n_capitals > 0.5 * n_letters"),
    Rule(
        "word_length",
        "word_chars > 3 * n_words AND word_chars < 7 * n_words",
        "word_chars < 2 * n_words OR word_chars > 10 * n_words",
    ),
    Rule(
        "function_words",
        "n_function_words > 0.1 * n_words",
        "n_function_words + 1 < 0.02 * n_words",
    ),
    Rule(
        "variety",
        "n_distinct_words > 0.4 * n_words",
        "n_distinct_words < least(0.2 * n_words, 200)",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    Rule(
        "sentences",
        "n_finished_lines > 0.5 * n_lines",
        "n_finished_lines < 0.12 * n_lines",
    ),
)


def compute_text_stats(
    docs: DataFrame, identifier: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ``row_key`` and the exact, full-text counts used by the quality rules.

    Only lines containing a word are counted. ``n_dup_lines`` counts duplicates of an earlier line, and
    ``n_repeat_words`` counts words covered by a trigram that occurs more than once in the text.
    """
    body = col("body")
    words = col("words")
    lines = col("lines")
    function_words = sorted(
        {
            word
            for language_words in FUNCTION_WORDS.values()
            for word in language_words.split()
        }
    )
    tokenized = docs.select(
        row_key(identifier, text).alias("row_key"), text_or_empty(text).alias("body")
    ).withColumns(
        {
            "words": regexp_extract_all(body, lit(WORD), 0),
            "lines": F.filter(split(body, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(body, lit("[#*$%&|<>]")),
        "n_letters": length(body) - length(regexp_replace(body, r"[\p{L}\p{M}]+", "")),
        "n_capitals": regexp_count(body, lit(r"\p{Lu}")),
        "n_letterless_words": regexp_count(
            concat(lit(" "), body), lit(r"\s[^\s\p{L}]++(?!\S)")
        ),
        "n_function_words": size(
            F.filter(words, lambda word: word.isin(function_words))
        ),
        "n_distinct_words": size(array_distinct(words)),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_finished_lines": size(
            F.filter(lines, lambda line: right(line, lit(4)).rlike(r"[.!?…。]\W*$"))
        ),
        "n_repeat_words": _count_words_in_repeated_trigrams(col("triples")),
    }
    long_counts = {name: count.cast("long") for name, count in counts.items()}
    return tokenized.withColumn("triples", _sorted_trigrams(words)).select(
        "row_key", *alias_columns(long_counts)
    )


def evaluate_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    least_probability: float = 0.5,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the id, counts, ``votes``, ``quality_probability``, ``base_failed`` and ``kept`` for each input row.

    A document always fails if it has fewer than 50 words or over half of them are in repeated trigrams.
    Otherwise it is kept if its quality probability is at least ``least_probability``, regardless of
    individual votes. Rule accuracies are estimated from all of ``docs``.

    Null text is treated as empty: its counts are 0 and it fails. Ids may be null or duplicated, and identical
    texts get identical results. Other columns are ignored, and empty input returns no rows.
    """
    stats = materialize(compute_text_stats(docs, identifier, text))
    with_votes = stats.withColumn(
        "votes", struct(*(rule.vote().alias(rule.name) for rule in rules))
    )
    vote_cols = [f"votes.`{rule.name}`" for rule in rules]
    probability = fit_label_model(with_votes, vote_cols).posterior(vote_cols)
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    result_cols = {
        "quality_probability": probability,
        "base_failed": base_failed,
        "kept": ~base_failed & (probability >= least_probability),
    }
    return with_votes.select(
        col("row_key.id").alias(identifier), "*", *alias_columns(result_cols)
    )


def keep_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    least_probability: float = 0.5,
    identifier: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Filter ``docs`` to the rows that pass ``evaluate_quality_rules``, preserving all columns."""
    results = evaluate_quality_rules(docs, rules, least_probability, identifier, text)
    return repeat_rows(
        docs,
        row_key(identifier, text),
        results.selectExpr("row_key", "int(kept) AS copies"),
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return each word trigram with its position, sorted so that duplicates are adjacent."""

    def build_trigram(word: Column, pos: Column) -> Column:
        return struct(
            concat_ws(" ", word, words[pos + 1], words[pos + 2]).alias("run"),
            pos.alias("at"),
        )

    return sort_array(
        transform(F.slice(words, 1, greatest(size(words) - 2, lit(0))), build_trigram)
    )


def _count_words_in_repeated_trigrams(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, i: Column) -> Column:
        return (trigram["run"] == get(trigrams, i - 1)["run"]) | (
            trigram["run"] == get(trigrams, i + 1)["run"]
        )

    spans = transform(
        F.filter(trigrams, is_repeated),
        lambda trigram: sequence(trigram["at"], trigram["at"] + 2),
    )
    return size(array_distinct(flatten(spans)))
