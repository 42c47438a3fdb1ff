import numpy as np
import pyarrow as pa
import pytest

from spatewatch.llm import queries, statements
from spatewatch.llm.label_model import POOR, fit_label_model
from spatewatch.llm.quality_rules import (
    evaluate_quality_rules,
    keep_by_rules,
    compute_text_stats,
)
from tests.llm.made_up import junk, prose
from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    run_reference_sql,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, collect_by_key

pytestmark = pytest.mark.usefixtures("without_python_workers")


def test_text_stats_match_reference_sql(spark, corpus):
    verdicts = queries.rule_verdicts(spark, corpus).toArrow()
    assert_tables_equal(
        verdicts.drop_columns(["kept", "quality_probability"]),
        run_reference_sql(statements.TEXT_COUNTS, corpus),
    )
    for row in verdicts.to_pylist():
        assert row["kept"] == (
            not row["base_failed"] and row["quality_probability"] >= 0.5
        )


def test_counts_overlapping_repeats_and_exact_duplicate_lines(spark):
    texts = ["a a a a", "a b c x a b c", "a b a b", "x\n \nx\n \nx \n\nx"]
    stats_df = compute_text_stats(create_documents_df(spark, texts))
    repeat_counts = [
        (row.n_repeat_words, row.n_dup_lines) for row in sorted(stats_df.collect())
    ]
    assert repeat_counts == [(4, 0), (6, 0), (0, 0), (4, 2)]
    assert "Exchange" not in get_physical_plan(stats_df)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.98, 0.95, 0.9, 0.8, 0.6])
    accuracy_on_poor = np.array([0.7, 0.9, 0.6, 0.85, 0.55])
    is_good = rng.random((40_000, 1)) < 0.7
    is_correct = rng.random((40_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_poor
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((40_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(pa.table(list(votes.T), list("abcde")))
    model = fit_label_model(votes_df, votes_df.columns)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.02)
    assert model.accuracy_on_poor == pytest.approx(accuracy_on_poor, abs=0.03)


def test_single_failing_rule_is_outvoted_and_junk_is_dropped(spark):
    unpunctuated = prose(50).replace(".", "")
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [unpunctuated, *map(prose, range(40)), *map(junk, range(12)), None]
        )
    )
    verdict = collect_by_key(evaluate_quality_rules(docs_df), "doc_id")[0]
    assert verdict["votes"]["sentences"] == POOR and verdict["kept"]
    filtered_df = keep_by_rules(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes and set(
        collect_by_key(filtered_df, "doc_id")
    ) == set(range(41))


@pytest.mark.parametrize(("make", "kept"), [(prose, 300), (junk, 0)])
def test_single_class_corpus_is_entirely_kept_or_dropped(spark, make, kept):
    assert (
        keep_by_rules(create_documents_df(spark, list(map(make, range(300))))).count()
        == kept
    )


def test_verdicts_match_unseen_labels(spark, data_dir):
    predicted = collect_by_key(
        queries.rule_verdicts(spark, data_dir).filter("NOT base_failed"),
        "doc_id",
        "kept",
    )
    matches = [
        predicted[row["doc_id"]] == row["quality"]
        for row in read_parquet_rows(data_dir, "labels")
        if row["doc_id"] in predicted
    ]
    assert np.mean(matches) > 0.98
