"""Count BPE tokens per text without generating token IDs."""

from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from spatewatch.llm.batches import ArrowLruCache, apply_to_texts
from spatewatch.llm.columns import text_or_empty
from spatewatch.llm.vocabulary import CACHE_BYTES, Vocabulary, merge_symbols


class TokenCounter:
    """Count each word's tokens as its byte length minus the number of BPE merges, with no ID lookup."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary

    def count(self, text: str) -> int:
        vocabulary, num_tokens = self.vocabulary, 0
        for word in vocabulary.words(text):
            if isinstance(word, int):
                num_tokens += 1
            else:
                symbols = list(word)
                symbols[-1] += vocabulary.word_end
                num_tokens += len(symbols) - merge_symbols(symbols, vocabulary.ranks)
        return num_tokens

    def count_all(self, texts: pa.Array) -> pa.Array:
        pieces = self.vocabulary.pieces(texts)
        return pa.array(pieces.total(self._count_each(pieces.distinct).to_numpy()))

    @cached_property
    def _count_each(self) -> ArrowLruCache:
        return ArrowLruCache(
            lambda pieces: pa.array(list(map(self.count, pieces)), pa.int64()),
            CACHE_BYTES,
        )


def with_token_counts(
    docs: DataFrame, tokenizer_path: str | Path, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, the UTF-8 byte length and token count of each full text.

    No BOS or EOS token is added; a special token that appears in the text counts as one token. Null text
    is treated as empty, so both counts are 0. Rows are processed independently: duplicates are preserved
    and empty input returns no rows. Existing columns with these names are replaced. No shuffle is needed.
    """
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(Vocabulary(tokenizer_path))
    )
    return docs.withColumns(
        {
            "n_bytes": octet_length(text_or_empty(text)).cast("long"),
            "n_tokens": apply_to_texts(
                lambda texts: broadcast_counter.value.count_all(texts), text, "long"
            ),
        }
    )
