import base64
import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from spatewatch.llm import queries, statements
from spatewatch.llm.attention import NetworkConfig, Weights, init_parameters
from spatewatch.llm.batches import lengths_to_offsets
from spatewatch.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    score_corpus,
    train_language_model,
    with_model_scores,
)
from spatewatch.llm.subwords import (
    DirectPath,
    PairCounts,
    SubwordTokenizer,
    assign_symbols,
)
from spatewatch.llm.tables import store
from spatewatch.llm.vocabulary import tokenizer_file
from spatewatch.llm.word_counts import count_words, look_up_common_words, unigram_scores
from tests.llm.made_up import EDGE_CASE_TEXTS, prose, table
from tests.llm.support import (
    create_documents_df,
    compute_hash_bucket,
    run_reference_sql,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, collect_by_key, collect_rows

TINY_SHAPE = NetworkConfig(symbols=8, classes=3, width=4, window=6, stride=4)
SUBWORDS = 12


@pytest.fixture(scope="module")
def reader():
    return SubwordTokenizer(tokenizer_file(queries.SCORING_TOKENIZER))


@pytest.fixture
def tiny_model():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 20, SUBWORDS).astype(float)
    bigram_counts = rng.integers(0, 4, (TINY_SHAPE.symbols, TINY_SHAPE.symbols)).astype(
        np.float32
    )
    bigram_counts[:, TINY_SHAPE.blank] = 0
    direct = DirectPath.from_counts(
        counts,
        assign_symbols(counts, TINY_SHAPE.blank),
        bigram_counts,
        TINY_SHAPE.classes,
    )
    return LanguageModel(
        TINY_SHAPE,
        np.dtype(np.uint16),
        direct,
        rng.normal(0, 0.7, len(init_parameters(TINY_SHAPE, 0))),
    )


def score_texts(model, texts):
    return model.log10_probabilities(
        pa.array([np.array(ids, np.uint16).tobytes() for ids in texts])
    )


def score_token_by_token(model, ids):
    """Compute the reference log10 probability one token at a time, without windows, masks or batching."""
    direct = model.direct
    weights = Weights.within(model.parameters, TINY_SHAPE)
    log_prob = 0.0
    symbols = [TINY_SHAPE.blank] * (TINY_SHAPE.overlap + 1) + direct.symbol_of[
        ids
    ].tolist()
    for i, subword in enumerate(ids):
        *context, target = symbols[
            i - i % TINY_SHAPE.stride : i + TINY_SHAPE.overlap + 2
        ]
        embeddings = weights.embedding[context]
        logits = (
            (embeddings @ weights.key)
            @ (embeddings[-1] @ weights.query)
            / math.sqrt(TINY_SHAPE.width)
        )
        attention = np.exp(logits + weights.distance[: len(context)][::-1])
        hidden_state = embeddings[-1] + attention / attention.sum() @ (
            embeddings @ weights.value
        )
        odds = np.exp(hidden_state @ weights.output) * direct.class_odds[context[-1]]
        log_prob += math.log(odds[direct.class_of[target]] / odds.sum())
        log_prob += (
            direct.log_in_class[context[-1], target] + direct.log_in_symbol[subword]
        )
    return log_prob / math.log(10)


def test_batched_scoring_matches_causal_token_by_token_reference(tiny_model):
    rng = np.random.default_rng(1)
    texts = [
        rng.integers(SUBWORDS, size=length) for length in (1, 3, 4, 5, 8, 9, 400, 2)
    ]
    expected = [score_token_by_token(tiny_model, ids) for ids in texts]
    assert score_texts(tiny_model, texts) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("length", [1, 3, 4, 9])
def test_next_subword_probabilities_sum_to_one(tiny_model, length):
    prefix = list(range(length))
    prefix_score, *extended_scores = score_texts(
        tiny_model, [prefix, *([*prefix, subword] for subword in range(SUBWORDS))]
    )
    assert sum(
        10 ** (score - prefix_score) for score in extended_scores
    ) == pytest.approx(1, abs=1e-4)


def test_gradient_matches_finite_differences(tiny_model):
    windows, _ = TINY_SHAPE.windows(
        np.random.default_rng(2).integers(TINY_SHAPE.blank, size=23),
        lengths_to_offsets([9, 14]),
    )

    def loss(parameters):
        return (
            -replace(tiny_model, parameters=parameters)
            .network()
            .log_chances(windows)
            .sum()
        )

    deltas = np.eye(len(tiny_model.parameters)) * 1e-6
    numerical_gradient = [
        (loss(tiny_model.parameters + delta) - loss(tiny_model.parameters - delta))
        / 2e-6
        for delta in deltas
    ]
    assert tiny_model.network().gradient(windows) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_attention_learns_dependencies_beyond_bigrams(spark, reader):
    def make_phrases(seed, consistent=True):
        """Generate phrases whose last word is determined by the first, or random if not ``consistent``."""
        rng = random.Random(seed)
        targets = {"red": "one", "blue": "two", "green": "three"}
        cues = rng.choices(list(targets), k=200)
        return " ".join(
            f"{cue} is then {targets[cue if consistent else rng.choice(cues)]}"
            for cue in cues
        )

    training_config = TrainingConfig(
        NetworkConfig(symbols=12, classes=12), learning_rate=0.03
    )
    model = train_language_model(
        create_documents_df(spark, list(map(make_phrases, range(1200)))).repartition(2),
        reader,
        training_config,
    )
    held_out = reader.packed_ids(
        pa.array([make_phrases(-1), make_phrases(-1, consistent=False)])
    )
    consistent_score, inconsistent_score = model.log10_probabilities(held_out)
    bigram_score, _ = replace(
        model, parameters=init_parameters(model.shape, 0)
    ).log10_probabilities(held_out)
    assert bigram_score == pytest.approx(400 * math.log10(1 / 3), rel=0.05)
    assert consistent_score == pytest.approx(200 * math.log10(1 / 3), rel=0.15)
    assert inconsistent_score < bigram_score


def test_score_is_independent_of_other_rows_and_columns(spark, reader):
    docs = with_conflicting_columns(
        create_documents_df(spark, [*map(prose, range(20)), *EDGE_CASE_TEXTS])
    ).coalesce(2)
    model = train_language_model(
        docs, reader, TrainingConfig(NetworkConfig(symbols=200), averagings=2)
    )
    scored = collect_by_key(with_model_scores(docs, reader, model), "doc_id")
    for row in scored.values():
        (expected,) = model.log10_probabilities(
            reader.packed_ids(pa.array([row["text"] or ""]))
        )
        assert (
            row["score"] == pytest.approx(expected, rel=1e-5)
            and expected < 0
            and row["part"] == "mine"
        )


def test_subwords_decode_to_full_normalized_text(reader):
    lines = tokenizer_file(queries.SCORING_TOKENIZER).read_bytes().splitlines()
    id_to_token = {
        int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)
    } | {reader.end: b"<end>"}
    texts = [text or "" for text in [*EDGE_CASE_TEXTS, "z" * 2_000_000]]
    for text, packed in zip(
        texts, reader.packed_ids(pa.array(texts)).to_pylist(), strict=True
    ):
        decoded = b"".join(
            map(id_to_token.get, np.frombuffer(packed, reader.id_type).tolist())
        )
        assert decoded == b" ".join([b"", *text.encode().lower().split()]) + b"<end>"


def test_empty_training_set_gives_uniform_subword_probabilities(spark, reader):
    docs = with_conflicting_columns(create_documents_df(spark, ["the river"]))
    (row,) = collect_rows(
        score_corpus(
            docs,
            lit(False),
            reader,
            TrainingConfig(NetworkConfig(symbols=50), averagings=1),
        )
    )
    assert row["score"] == pytest.approx(-3 * math.log10(reader.size))
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
    ) == (3, 0, 0, 0)
    assert row["row"] == row["part"] == row["odd.name"] == "mine"


def test_unigram_scores_are_independent_of_common_word_budget(spark):
    docs = create_documents_df(spark, [*map(prose, range(30)), *EDGE_CASE_TEXTS])

    def compute_scores(common_bytes):
        counts = count_words(docs.filter("doc_id % 3 > 0"), common_bytes=common_bytes)
        lookup_df = docs.select("doc_id", look_up_common_words("text", counts)).toDF(
            "number", "found"
        )
        return unigram_scores(store(lookup_df, "words"), counts).toArrow()

    for common_bytes in (0, 2000):
        assert_tables_equal(compute_scores(common_bytes), compute_scores(10**7))


def test_query_baseline_matches_reference_sql(spark, corpus):
    held_out = {
        row["doc_id"]: compute_hash_bucket(row["doc_id"], 7) == 2
        for row in read_parquet_rows(corpus, "documents")
    }
    folds = table(
        held_out.items(), pa.schema({"doc_id": pa.int64(), "held_out": pa.bool_()})
    )
    expected = run_reference_sql(statements.UNIGRAM_SCORES, corpus, folds=folds)
    scored = queries.language_model_scores(spark, corpus).toArrow()
    assert_tables_equal(scored.drop_columns(["score", "n_subwords"]), expected)
    assert all(-math.inf < score < 0 for score in scored["score"].to_pylist())


def test_rare_subword_order_affects_score_with_large_vocabulary(spark, reader):
    lines = tokenizer_file(queries.SCORING_TOKENIZER).read_bytes().splitlines()
    tokens = [base64.b64decode(line.split()[0]) for line in lines]
    words = [
        token[1:].decode()
        for token in tokens
        if token[:1] == b" " and token[1:].isalpha() and token.islower()
    ]
    common_text = " ".join(words[:3000])
    rare_words = words[3000:3004]
    texts = [*[common_text] * 6, *[" ".join(rare_words)] * 3]
    model = train_language_model(create_documents_df(spark, texts).coalesce(2), reader)
    swapped_text = " ".join(rare_words[i] for i in (0, 2, 1, 3))
    original_score, swapped_score = model.log10_probabilities(
        reader.packed_ids(pa.array([texts[-1], swapped_text]))
    )
    assert original_score > swapped_score + 3

    seen_ids = np.unique(
        np.frombuffer(
            b"".join(reader.packed_ids(pa.array(texts)).to_pylist()), reader.id_type
        )
    )
    symbols = model.direct.symbol_of[seen_ids[seen_ids != reader.end]]
    weight_deltas = Weights.within(
        model.parameters - init_parameters(model.shape, TrainingConfig().seed),
        model.shape,
    )
    assert (
        len(set(symbols)) == len(symbols) > 3000
        and weight_deltas.embedding[symbols].any(axis=1).all()
    )


def test_probabilities_sum_to_one_with_fifty_thousand_symbols():
    config = replace(TINY_SHAPE, symbols=50_002)
    subwords = np.arange(50_000)
    bigram_counts = PairCounts.summed(
        subwords, np.roll(subwords, -1), np.full(50_000, 9.0), config.symbols
    )
    direct = DirectPath.from_counts(
        bigram_counts.uses,
        assign_symbols(bigram_counts.uses, config.blank),
        bigram_counts,
        config.classes,
    )
    model = LanguageModel(
        config, np.dtype(np.uint16), direct, init_parameters(config, 0)
    )
    scores = score_texts(
        model, [[49_000], *([49_000, subword] for subword in subwords)]
    )
    probabilities = 10 ** (scores[1:] - scores[0])
    assert (probabilities.sum(), probabilities[49_001]) == pytest.approx(
        (1, 9 / 11), abs=1e-3
    )
