import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from spatewatch.llm import queries, statements
from spatewatch.llm.mixing import (
    apply_mix,
    plan_mix,
    pivotal_step,
    weights_by_name,
    round_robin_weights,
)
from tests.llm import made_up
from tests.llm.support import run_reference_sql, with_conflicting_columns
from tests.support import assert_tables_equal, collect_rows


def create_corpus_df(spark, sizes_by_source):
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    documents = [
        (i, "word " * size, "en", source, None) for i, (source, size) in enumerate(rows)
    ]
    return spark.createDataFrame(made_up.table(documents, made_up.DOCUMENT_SCHEMA))


def group_by_source(plan):
    grouped = defaultdict(list)
    for row in plan:
        grouped[row["source"]].append(row)
    return grouped


def assert_near_targets(plan):
    for rows in group_by_source(plan).values():
        expected_copies = rows[0]["target"] / max(rows[0]["source_size"], 1)
        assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) <= max(
            row["size"] for row in rows
        )
        assert all(
            abs(row["copies"] - expected_copies) < 1
            and row["taken"] == row["copies"] * row["size"]
            for row in rows
        )


def test_pivotal_step_resolves_one_item_and_preserves_word_count_and_expectations():
    rng = random.Random(0)
    for _ in range(50):
        first_prob, second_prob, sizes = (
            rng.random(),
            rng.random(),
            (rng.randint(1, 900), rng.randint(1, 900)),
        )
        outcomes = np.array(
            [
                pivotal_step(
                    first_prob, sizes[0], second_prob, sizes[1], (i + 0.5) / 2000
                )
                for i in range(2000)
            ]
        )
        assert (
            np.isin(outcomes, (0, 1)).any(axis=1).all()
            and ((outcomes >= 0) & (outcomes <= 1)).all()
        )
        assert outcomes @ sizes == pytest.approx(
            first_prob * sizes[0] + second_prob * sizes[1]
        )
        assert outcomes.mean(axis=0) == pytest.approx(
            [first_prob, second_prob], abs=1e-3
        )


def test_excess_from_capped_sources_is_redistributed(spark):
    docs = create_corpus_df(
        spark, {None: [1000], "b": [1000], "a": [350], "B": [100], "é": [0]}
    )
    plan = collect_rows(plan_mix(docs, round_robin_weights([5, 2, 1]), volume=1.5))
    targets = {row["source"]: row["target"] for row in plan}
    assert targets == pytest.approx({"B": 200, "a": 700, "b": 925, "é": 0, None: 1850})


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark, request):
    rng = random.Random(1)
    counts = {"hot": 900, "b": 70, None: 1}
    docs = create_corpus_df(
        spark, {name: rng.choices(range(60), k=count) for name, count in counts.items()}
    )

    def collect_plan(df, seed=1):
        plan = plan_mix(
            df,
            weights_by_name({"hot": 6, None: 0.01}, otherwise=1),
            volume=0.7,
            seed=seed,
            fan_in=6,
        )
        return sorted(collect_rows(plan), key=lambda row: row["doc_id"])

    plan = collect_plan(docs)
    assert_near_targets(plan)
    assert plan != collect_plan(docs, seed=2)
    request.getfixturevalue("as_if_large")
    assert plan == collect_plan(docs.repartition(5, "text"))


def test_sampling_probability_is_independent_of_document_length(spark):
    plan = collect_rows(
        plan_mix(
            create_corpus_df(spark, {"a": [1, 40] * 3000}),
            weights_by_name({"a": 1}),
            volume=0.3,
            fan_in=100,
        )
    )
    for size in (1, 40):
        assert np.mean(
            [row["copies"] for row in plan if row["size"] == size]
        ) == pytest.approx(0.3, abs=0.03)


def test_apply_mix_follows_plan_with_duplicate_rows(spark):
    single_doc = create_corpus_df(spark, {"a": [10]})
    other_docs = create_corpus_df(spark, {"b": [5] * 20, "unwanted": [3]})
    docs = with_conflicting_columns(
        single_doc.selectExpr("*", "explode(sequence(1, 10))")
        .drop("col")
        .union(other_docs)
    )
    mixed = apply_mix(
        docs, plan_mix(docs, weights_by_name({"a": 130, "b": 50}), volume=180 / 203)
    )
    assert mixed.dtypes == docs.dtypes
    assert Counter(row.source for row in mixed.collect()) == {"a": 13, "b": 10}


def test_rejects_invalid_weights():
    for weights in ([], [-1], [float("nan")]):
        with pytest.raises(ValueError, match="Weights"):
            round_robin_weights(weights)


def test_source_mix_query_matches_reference_sizes_and_meets_targets(spark, corpus):
    plan = queries.source_mix(spark, corpus).toArrow()
    assert_tables_equal(
        plan.select(["doc_id", "size", "source_size"]),
        run_reference_sql(statements.SOURCE_SIZES, corpus),
    )
    assert_near_targets(plan.to_pylist())
    sources = [rows[0] for rows in group_by_source(plan.to_pylist()).values()]
    assert sum(row["target"] for row in sources) == pytest.approx(
        1.5 * sum(row["source_size"] for row in sources)
    )
    assert all(row["target"] <= 2 * row["source_size"] for row in sources)
