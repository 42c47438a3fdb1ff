import numpy as np
import pyarrow as pa
import pytest

from spatewatch.llm import queries
from spatewatch.llm.quality_ranking import (
    filter_by_quality,
    fit_ranker_from_labels,
    fit_ranker_from_preferences,
    with_quality_scores,
)
from spatewatch.llm.text_features import FEATURES, extract_text_features
from tests.llm import made_up
from tests.llm.made_up import EDGE_CASE_TEXTS, junk, prose
from tests.llm.support import (
    create_documents_df,
    compute_hash_bucket,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows

TEXTS = [*map(prose, range(80)), *map(junk, range(20))]


def create_labels_df(spark, labels):
    return spark.createDataFrame(made_up.table(labels, made_up.LABEL_SCHEMA))


@pytest.fixture(scope="module")
def ranker(spark):
    return fit_ranker_from_labels(
        create_documents_df(spark, TEXTS),
        create_labels_df(spark, [(i, int(i < 80)) for i in range(100)]),
    )


def test_features_are_finite_and_independent_of_batching():
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, "A b c\nA b c\n12 #"]]
    batch_features = extract_text_features(pa.array(texts))
    assert np.isfinite(batch_features).all()
    assert np.array_equal(
        batch_features,
        np.vstack([extract_text_features(pa.array([text])) for text in texts]),
    )
    last_row = dict(zip(FEATURES, batch_features[-1]))
    assert (
        last_row["repeated_words"],
        last_row["repeated_triples"],
        last_row["repeated_lines"],
    ) == (3 / 8, 1 / 8, 1 / 3)
    assert (last_row["capitals"], last_row["digits"], last_row["other_marks"]) == (
        2 / 9,
        2 / 9,
        1 / 9,
    )


def test_ranker_recovers_true_scores_from_noisy_preferences(spark):
    rng = np.random.default_rng(0)
    texts = [f"{prose(seed)} {'7' * 4 * seed}" for seed in range(40)]
    true_scores = np.array(
        [-15 * text.count("7") / len("".join(text.split())) for text in texts]
    )
    left, right = rng.integers(40, size=(2, 3000))
    left_wins = rng.random(3000) < 1 / (
        1 + np.exp(true_scores[right] - true_scores[left])
    )
    pair_indices = {
        "better": np.where(left_wins, left, right),
        "worse": np.where(left_wins, right, left),
    }
    pairs_df = spark.createDataFrame(
        pa.table(
            {
                name: pa.array(texts).take(indices)
                for name, indices in pair_indices.items()
            }
        )
    )
    predicted_scores = (
        extract_text_features(pa.array(texts))
        @ fit_ranker_from_preferences(pairs_df).weights
    )
    assert np.std(predicted_scores - true_scores) < 0.25 * np.std(true_scores)


def test_threshold_matches_requested_quantile(spark, ranker):
    scored_rows = collect_rows(
        with_quality_scores(create_documents_df(spark, TEXTS), ranker, reject_share=0.5)
    )
    assert 48 <= sum(not row["predicted"] for row in scored_rows) <= 50
    assert all(
        row["predicted"] == (row["score"] >= 0.3) and 0 <= row["score"] <= 1
        for row in scored_rows
    )


def test_filter_keeps_ties_at_threshold(spark, ranker):
    assert (
        filter_by_quality(
            create_documents_df(spark, [prose(1)] * 10), ranker, reject_share=0.9
        ).count()
        == 10
    )


@pytest.mark.parametrize("spoilt", [0, 3, 60])
def test_filter_drops_only_unseen_junk_regardless_of_class_balance(
    spark, ranker, spoilt
):
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark, [*map(prose, range(200, 240)), *map(junk, range(300, 300 + spoilt))]
        )
    )
    filtered_df = filter_by_quality(docs_df, ranker)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_by_key(filtered_df, "doc_id", "score") == dict.fromkeys(
        range(40), "mine"
    )


def test_training_caps_examples_and_ignores_invalid_labels(spark):
    docs_df = with_conflicting_columns(create_documents_df(spark, TEXTS))
    capped_ranker = fit_ranker_from_labels(
        docs_df,
        create_labels_df(spark, [(i, int(i < 80)) for i in range(100)]),
        most_examples=30,
    )
    assert len(capped_ranker.good) + len(capped_ranker.poor) == 30
    labels = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 0), (90, 0)]
    edge_case_ranker = fit_ranker_from_labels(
        docs_df.union(docs_df), create_labels_df(spark, labels)
    )
    assert (len(edge_case_ranker.good), len(edge_case_ranker.poor)) == (1, 1)


@pytest.mark.parametrize("mark", [0, 1])
def test_single_class_labels_reject_no_documents(spark, mark):
    docs_df = create_documents_df(spark, TEXTS)
    assert (
        filter_by_quality(
            docs_df,
            fit_ranker_from_labels(
                docs_df, create_labels_df(spark, [(0, mark), (90, mark)])
            ),
        ).count()
        == 100
    )


def test_quality_scores_query_scores_every_row(spark, corpus):
    scored_rows = collect_rows(queries.quality_scores(spark, corpus))
    assert len(scored_rows) == len(read_parquet_rows(corpus, "documents"))
    assert all(
        0 <= row["score"] <= 1
        and row["held_out"] == (compute_hash_bucket(row["doc_id"], 5) == 0)
        for row in scored_rows
    )


def test_held_out_accuracy(spark, data_dir):
    predicted = collect_by_key(
        queries.quality_scores(spark, data_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    labels = [
        row
        for row in read_parquet_rows(data_dir, "labels")
        if row["doc_id"] in predicted
    ]
    assert (
        np.mean([predicted[row["doc_id"]] == row["quality"] for row in labels]) > 0.95
    )


def test_held_out_labels_do_not_leak_into_scores(spark, odd_corpus, tmp_path):
    tables = made_up.make_edge_case_tables()
    tables["labels"] = [
        (doc_id, int(not label) if compute_hash_bucket(doc_id, 5) == 0 else label)
        for doc_id, label in tables["labels"]
    ]
    flipped_corpus = made_up.write_tables(tmp_path, tables)
    results = [
        queries.quality_scores(spark, corpus_dir).collect()
        for corpus_dir in (odd_corpus, flipped_corpus)
    ]
    assert sorted(results[0], key=repr) == sorted(results[1], key=repr)
