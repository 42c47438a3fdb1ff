"""Score texts with a causal self-attention language model trained on the corpus itself.

Training runs for one epoch, split into a few rounds over disjoint shards of the texts. In each round,
every task trains the current weights on its local texts and Spark averages the results (federated
averaging; McMahan et al., 2017). The model uses up to 17 MB, plus about 340 bytes per distinct
subword and 8 bytes per distinct bigram in the training texts.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from spatewatch.filesystem import FileSystem
from spatewatch.functions.draws import DEFAULT_SEED
from spatewatch.llm.attention import Adam, Network, NetworkConfig, init_parameters
from spatewatch.llm.batches import (
    Batches,
    iter_column_slices,
    apply_to_arrays,
    apply_to_texts,
    map_batches,
    segment_sums,
    iter_slices,
)
from spatewatch.llm.subwords import (
    DirectPath,
    PairCounts,
    SubwordTokenizer,
    assign_symbols,
    unpack_ids,
)
from spatewatch.llm.word_counts import count_words, look_up_common_words, unigram_scores
from spatewatch.operators.columns import alias_columns
from spatewatch.workspace import materialize, make_temp_path

_WINDOW_BATCH_SIZE = 64
_SLICES_PER_AGGREGATION = 16
_SCORE_SCHEMA = "score double, n_subwords long"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The learning rate decays linearly over ``averagings`` rounds of weight averaging."""

    shape: NetworkConfig = NetworkConfig()
    averagings: int = 4
    learning_rate: float = 0.01
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class LanguageModel:
    """Class-based language model: attention predicts the class, and counts predict the subword within it."""

    shape: NetworkConfig
    id_type: np.dtype
    direct: DirectPath
    parameters: np.ndarray

    def network(self) -> Network:
        return Network(
            self.shape,
            self.parameters.copy(),
            self.direct.class_odds,
            self.direct.class_of,
        )

    def log10_probabilities(self, packed_ids: pa.Array) -> np.ndarray:
        """Return each text's log10 probability, including its end token. Overlapping windows score each token once."""
        ids, offsets = unpack_ids(packed_ids, self.id_type)
        symbols = self.direct.symbol_of[ids]
        network = self.network()
        windows, window_offsets = self.shape.windows(symbols, offsets)
        class_log_probs = np.concatenate(
            [network.log_chances(batch) for batch in _iter_window_batches(windows)]
        ).ravel()
        prev_symbols = _lag_within_texts(symbols, offsets, self.shape.blank)
        in_class_log_probs = (
            self.direct.log_in_class[prev_symbols, symbols]
            + self.direct.log_in_symbol[ids]
        )
        return (
            segment_sums(class_log_probs, window_offsets * self.shape.stride)
            + segment_sums(in_class_log_probs, offsets)
        ) / math.log(10)

    def scores(self, packed_ids: pa.Array) -> pa.Array:
        scores = np.concatenate(
            [self.log10_probabilities(chunk) for chunk in iter_slices(packed_ids)]
        )
        lengths = np.diff(unpack_ids(packed_ids, self.id_type)[1])
        return pa.StructArray.from_arrays([scores, lengths], ["score", "n_subwords"])


def score_corpus(
    docs: DataFrame,
    is_training: Column,
    reader: SubwordTokenizer,
    training: TrainingConfig = TrainingConfig(),
    text: str = "text",
) -> DataFrame:
    """Train on the rows matching ``is_training``, then score all rows with the language and unigram models.

    Returns every row with the text column dropped and the columns of ``with_model_scores`` and
    ``unigram_scores`` added. Each text is tokenized only once for both training and scoring.

    Null text is treated as empty and scored as a single end token. With no training rows, all subwords
    are equally likely and every word is out of vocabulary. Duplicate rows are preserved and each one
    counts in training. Empty input gives empty output, and existing columns with the output names are
    overwritten.
    """
    word_counts = count_words(docs.filter(is_training), text)
    # Use a placeholder instead of dropping the text: it may be the only column, and a struct needs at least one field.
    extra_columns = {
        "row": struct("*").withField(f"`{text}`", lit(0)),
        "is_training": is_training,
        "found": look_up_common_words(text, word_counts),
    }
    with _encode_documents(docs, reader, training, text, **extra_columns) as encoded:
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            _fit(encoded.filter("is_training"), reader, training)
        )
        model_scores = apply_to_arrays(
            lambda packed_ids: broadcast_model.value.scores(packed_ids),
            "ids",
            _SCORE_SCHEMA,
        ).alias("by_model")
        scored = encoded.select("number", "row", model_scores).select(
            "number", "row", "by_model.*"
        )
        scored = materialize(
            scored.join(unigram_scores(encoded, word_counts), "number").drop("number")
        )
    row = col("row")
    for name in scored.drop("row").columns:
        row = row.withField(name, col(name))
    return scored.select(row.alias("row")).select("row.*").drop(text)


def train_language_model(
    docs: DataFrame,
    reader: SubwordTokenizer,
    training: TrainingConfig = TrainingConfig(),
    text: str = "text",
) -> LanguageModel:
    """Train a model on the full texts of ``docs`` for scoring other texts. Deterministic for a given partitioning."""
    with _encode_documents(docs, reader, training, text) as encoded:
        return _fit(encoded, reader, training)


def with_model_scores(
    docs: DataFrame, reader: SubwordTokenizer, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or overwrite ``score`` (log10 probability of the full text) and ``n_subwords`` (including the end token).

    Null text is treated as empty. Rows are scored independently, without a shuffle.
    """
    broadcast_tokenizer, broadcast_model = map(
        docs.sparkSession.sparkContext.broadcast, (reader, model)
    )

    def score_texts(texts: pa.Array) -> pa.Array:
        return broadcast_model.value.scores(broadcast_tokenizer.value.packed_ids(texts))

    scored = docs.withColumn("score", apply_to_texts(score_texts, text, _SCORE_SCHEMA))
    return scored.withColumns(
        {"score": col("score.score"), "n_subwords": col("score.n_subwords")}
    )


@contextmanager
def _encode_documents(
    docs: DataFrame,
    reader: SubwordTokenizer,
    training: TrainingConfig,
    text: str,
    **more: Column,
) -> Iterator[DataFrame]:
    """Yield a DataFrame of each text's token ``ids``, unique row id (``number``) and training shard (``part``).

    The data is staged in temporary Parquet files that are removed when the context exits.
    """
    spark = docs.sparkSession
    broadcast_tokenizer = spark.sparkContext.broadcast(reader)
    temp_path = make_temp_path(spark, "subwords")
    ids = apply_to_texts(
        lambda texts: broadcast_tokenizer.value.packed_ids(texts), text, "binary"
    )
    encoded = docs.select(
        *alias_columns({"number": monotonically_increasing_id(), "ids": ids, **more})
    )
    encoded = encoded.withColumn("part", pmod(xxhash64("ids"), training.averagings))
    with FileSystem(spark, temp_path).scratch_beside(temp_path) as scratch_dir:
        encoded.write.parquet(f"{scratch_dir}/ids", partitionBy="part")
        yield spark.read.schema(encoded.schema).parquet(f"{scratch_dir}/ids")


def _fit(
    encoded: DataFrame, reader: SubwordTokenizer, training: TrainingConfig
) -> LanguageModel:
    config, direct_path = _count_direct_path(
        encoded.select("ids"), reader.size, reader.id_type, training.shape
    )
    model = LanguageModel(
        config, reader.id_type, direct_path, init_parameters(config, training.seed)
    )
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
    for shard_id in range(training.averagings):
        shard = encoded.filter(col("part") == shard_id)
        learning_rate = training.learning_rate * (1 - shard_id / training.averagings)
        model = replace(
            model,
            parameters=_train_and_average(
                shard,
                broadcast_model,
                model.parameters,
                learning_rate,
                training.seed + shard_id,
            ),
        )
    broadcast_model.destroy()
    return model


def _count_direct_path(
    encoded: DataFrame, vocab_size: int, id_type: np.dtype, config: NetworkConfig
) -> tuple[NetworkConfig, DirectPath]:
    """Aggregate bigram counts in Spark, then collect them to resolve the symbol count and build the direct path."""

    def count_bigrams(batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunks in batched(
            iter_column_slices(batches, "ids"), _SLICES_PER_AGGREGATION
        ):
            chunk_counts = []
            for ids, offsets in (unpack_ids(chunk, id_type) for chunk in chunks):
                chunk_counts.append(
                    np.unique(
                        _lag_within_texts(ids, offsets, vocab_size) * vocab_size + ids,
                        return_counts=True,
                    )
                )
            bigrams, counts = map(np.concatenate, zip(*chunk_counts))
            bigrams, inverse = np.unique(bigrams, return_inverse=True)
            yield pa.record_batch(
                [*np.divmod(bigrams, vocab_size), np.bincount(inverse, counts)],
                ["last", "next", "uses"],
            )

    partial_counts = map_batches(
        encoded, count_bigrams, "last long, next long, uses double"
    )
    total_counts = partial_counts.groupBy("last", "next").agg(
        F.sum("uses").alias("uses")
    )
    collected = total_counts.selectExpr(
        "int(last)", "int(next)", "float(uses)"
    ).toArrow()
    prev_ids, next_ids, bigram_counts = (
        column.to_numpy() for column in collected.columns
    )
    unigram_counts = np.bincount(next_ids, bigram_counts, vocab_size)

    # Reserve two symbols beyond the observed subwords: one for unseen subwords and one for the blank.
    config = replace(
        config,
        symbols=config.symbols or max(int(np.count_nonzero(unigram_counts)), 1) + 2,
    )
    id_to_symbol = assign_symbols(unigram_counts, config.blank)
    pair_counts = PairCounts.summed(
        np.insert(id_to_symbol, vocab_size, config.blank)[prev_ids],
        id_to_symbol[next_ids],
        bigram_counts,
        config.symbols,
    )
    return config, DirectPath.from_counts(
        unigram_counts, id_to_symbol, pair_counts, config.classes
    )


def _train_and_average(
    encoded: DataFrame,
    broadcast_model: Broadcast,
    initial_parameters: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train from ``initial_parameters`` on each partition and average the results, weighted by subword count."""

    def train_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        model = replace(broadcast_model.value, parameters=initial_parameters)
        rng = np.random.default_rng(seed)
        n_subwords = 0
        network = model.network()
        optimizer = Adam(model.shape, network.parameters, learning_rate)
        for ids, offsets in (
            unpack_ids(chunk, model.id_type)
            for chunk in iter_column_slices(batches, "ids")
        ):
            windows, _ = model.shape.windows(model.direct.symbol_of[ids], offsets)
            for batch in _iter_window_batches(windows[rng.permutation(len(windows))]):
                optimizer.step(*network.sparse_gradient(batch))
            n_subwords += len(ids)
        if n_subwords:
            indices = np.arange(len(initial_parameters))
            yield pa.record_batch(
                {
                    "place": indices,
                    "value": network.parameters,
                    "seen": np.full_like(indices, n_subwords),
                }
            )

    local_parameters = map_batches(
        encoded.select("ids"), train_partition, "place long, value float, seen long"
    )
    means = (
        local_parameters.groupBy("place")
        .agg(expr("sum(double(value) * seen) / sum(seen) AS value"))
        .toArrow()
    )
    parameters = initial_parameters.copy()
    parameters[means["place"].to_numpy()] = means["value"].to_numpy()
    return parameters


def _lag_within_texts(
    values: np.ndarray, offsets: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1).astype(np.int64)
    shifted[offsets[:-1]] = fill_value
    return shifted


def _iter_window_batches(windows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        windows[start : start + _WINDOW_BATCH_SIZE]
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE)
    )
