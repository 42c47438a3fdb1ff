"""Mix sources to target weights using pivotal sampling, a form of dependent rounding (Deville and Tillé, 1998).

Each document's expected copy count is ``target / source_size``. The integer part is guaranteed, and
the fractional part is the inclusion probability (``chance``) of one extra copy. Probability is moved
between two documents at a time, preserving their expected total word count, until one reaches 0 or 1.
Each source therefore misses its target by less than one document, whereas the error of independent
sampling grows with the square root of the document count.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from spatewatch.functions.draws import DEFAULT_SEED
from spatewatch.llm.batches import Batches, map_batches
from spatewatch.llm.columns import WORD, row_key, text_or_empty
from spatewatch.llm.tables import join_groups, repeat_rows
from spatewatch.operators.ranking import with_global_row_number
from spatewatch.workspace import materialize, materialize_with_metrics

DEFAULT_FAN_IN = 4096

_NODE_KEYS = ("source", "node")

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name, defaulting to ``otherwise``."""
    _validate_weights([*weights.values(), otherwise])
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(otherwise)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, nulls last."""
    _validate_weights(weights)
    weight = lit([float(weight) for weight in weights])[
        ((col("turn") - 1) % len(weights)).cast("int")
    ]

    def assign_weights(sources: DataFrame) -> DataFrame:
        return (
            with_global_row_number(sources, [asc_nulls_last("source")], "turn")
            .withColumn("weight", weight)
            .drop("turn")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    most_copies: float = 2.0,
    seed: int = DEFAULT_SEED,
    fan_in: int = DEFAULT_FAN_IN,
    identifier: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Build a sampling plan with one row per row of ``docs``.

    Each row has the id, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``.
    Sizes are word counts. A budget of ``volume`` times the total word count is allocated to sources by
    weight. Each target is capped at ``most_copies`` times the source size, and the excess is
    redistributed to the other sources. The result depends on the rows and the seed, but not on row
    order or partitioning.

    A null source is treated as its own source. Null or empty text has size 0 and its copy count is
    rounded down. Rows with null or duplicate ids are planned individually, like any other row. Other
    columns are ignored, and empty input gives empty output.
    """
    if volume < 0 or most_copies < 0 or fan_in < 2:
        raise ValueError(
            "The volume and the copies must not be negative, and the fan-in must be 2 at least"
        )
    doc_sizes = materialize(
        docs.select(
            row_key(identifier, source, text).alias("row_key"),
            struct(col(source).alias("source")).alias("origin"),
            regexp_count(text_or_empty(text), lit(WORD)).cast("long").alias("size"),
        )
    )
    source_totals = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), count("*").alias("members")
    )
    sources, metrics = materialize_with_metrics(
        weighting(source_totals.select("*", "origin.source")),
        words=F.sum("source_size"),
        largest=F.max("members"),
    )
    targets = sources.withColumn(
        "target", _capped_target(sources, volume * (metrics["words"] or 0), most_copies)
    )

    expected_copies = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(float(most_copies))
    )
    candidates = join_groups(doc_sizes, targets, "origin", "inner").withColumns(
        {
            "copies": floor(expected_copies),
            "chance": when(
                col("size") > 0, expected_copies - floor(expected_copies)
            ).otherwise(0.0),
            "lot": xxhash64(lit(seed), "row_key"),
        }
    )
    rounded = _hierarchical_pivotal_sample(
        candidates.drop("origin", "weight"), metrics["largest"] or 0, fan_in
    )
    copies = col("copies") + col("chance").cast("long")
    return rounded.select(
        col("row_key.id").alias(identifier),
        *("source", "size", "source_size", "target"),
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "row_key",
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    identifier: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Repeat each row of ``docs`` by its copy count from ``plan_mix``, preserving all columns."""
    return repeat_rows(docs, row_key(identifier, source, text), plan)


def pivotal_step(
    prob_a: float, size_a: int, prob_b: float, size_b: int, draw: float
) -> tuple[float, float]:
    """Move probability between two documents until one reaches 0 or 1, and return both probabilities.

    The expected total word count is preserved. The uniform random ``draw`` picks the direction so
    that each probability is unchanged in expectation.
    """
    max_increase = min((1 - prob_a) * size_a, prob_b * size_b)
    max_decrease = min(prob_a * size_a, (1 - prob_b) * size_b)
    delta = (
        max_increase
        if draw * (max_increase + max_decrease) < max_decrease
        else -max_decrease
    )
    return _snap_probability(prob_a + delta / size_a), _snap_probability(
        prob_b - delta / size_b
    )


def _capped_target(sources: DataFrame, budget: float, most_copies: float) -> Column:
    """Compute targets by water-filling: raise the words per unit weight until capped sources' excess is redistributed."""
    cap = col("source_size") * float(most_copies)
    level = 0.0
    while True:
        is_capped = col("weight") * level >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        ).first()
        next_level = (
            (budget - (capped_words or 0.0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return least(cap, col("weight") * level)
        level = next_level


def _hierarchical_pivotal_sample(
    candidates: DataFrame, max_source_rows: int, fan_in: int
) -> DataFrame:
    """Round every ``chance`` to 0 or 1 using a tree reduction.

    Each source's documents are hashed into nodes of about ``fan_in`` rows. Each node passes at most one
    undecided row to its parent, and the row left at the root is resolved by a Bernoulli draw.
    """
    is_undecided = expr("chance > 0 AND chance < 1")
    rows = candidates.withColumn("node", pmod("lot", ceil(col("members") / fan_in)))
    decided, subtree_size = [], 1
    while subtree_size < max_source_rows:
        decided.append(rows.filter(~is_undecided))
        sorted_rows = (
            rows.filter(is_undecided)
            .repartition(*_NODE_KEYS)
            .sortWithinPartitions(*_NODE_KEYS, "lot", "size")
        )
        rows = materialize(
            map_batches(
                sorted_rows,
                _pivotal_sample_within_nodes,
                sorted_rows.schema.toNullable().toDDL(),
            )
        )
        rows = rows.withColumns(
            {"node": floor(col("node") / fan_in), "lot": xxhash64("lot")}
        )
        subtree_size *= fan_in
    final_draw = shiftrightunsigned("lot", 11) / 2.0**53
    decided.append(
        rows.withColumn("chance", (final_draw < col("chance")).cast("double"))
    )
    return reduce(DataFrame.unionByName, decided)


def _pivotal_sample_within_nodes(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Apply a pivotal step between each row and its node's one undecided row. Input must be sorted by node."""
    carryover, current_node, step = None, None, 0
    for batch in batches:
        rows, pivot = (
            (batch, None)
            if carryover is None
            else (pa.concat_batches([carryover, batch]), 0)
        )
        probs, sizes, hashes = (
            rows[name].to_numpy().tolist() for name in ("chance", "size", "lot")
        )
        nodes = list(zip(rows["source"].to_pylist(), rows["node"].to_pylist()))
        for i in range(len(rows) - len(batch), len(rows)):
            if nodes[i] != current_node:
                current_node, pivot, step = nodes[i], None, 0
            step += 1
            if pivot is not None:
                draw = xxh64_intdigest(hashes[i].to_bytes(8, signed=True), step) / 2**64
                probs[pivot], probs[i] = pivotal_step(
                    probs[pivot], sizes[pivot], probs[i], sizes[i], draw
                )
            pivot = next(
                (j for j in (pivot, i) if j is not None and 0 < probs[j] < 1), None
            )
        rows = rows.set_column(
            rows.schema.get_field_index("chance"),
            rows.schema.field("chance"),
            pa.array(probs),
        )
        carryover = None if pivot is None else rows[pivot : pivot + 1]
        yield (
            rows
            if pivot is None
            else pa.concat_batches([rows[:pivot], rows[pivot + 1 :]])
        )
    if carryover is not None:
        yield carryover


def _snap_probability(prob: float) -> float:
    return float(round(prob)) if abs(prob - round(prob)) < 1e-12 else prob


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            "Weights must be finite and not negative, and there must be one at least"
        )
