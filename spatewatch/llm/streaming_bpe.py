"""Streaming BPE: a bounded-lookahead transducer for encoding and a byte-to-text state machine for decoding.

Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023), show that a finite lookahead is sufficient.
"""

import codecs
from array import array
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spatewatch.llm.batches import ArrowLruCache, apply_to_arrays, apply_to_texts
from spatewatch.llm.vocabulary import (
    CACHE_BYTES,
    Ranks,
    Vocabulary,
    byte_alphabet,
    merge_symbols,
)

_IDS_PER_CHUNK = 4096


def required_lookahead(ranks: Ranks, word_end: str = "") -> int:
    """Return the number of bytes that must follow a token before further input can no longer change it.

    Unread input affects earlier tokens only through a chain of merges of increasing rank, each of which
    extends the unstable suffix by the length of its left operand. ``unstable_lengths`` maps each token
    to the maximum length of that suffix when the token may be the first unstable one.
    """
    unstable_lengths: defaultdict[str, int] = defaultdict(int)
    for left, right in sorted(ranks, key=ranks.get):
        if left + right in unstable_lengths:
            raise ValueError(
                f"The token {left + right!r} is made after a merge has used it, so no lookahead is known"
            )
        extended_length = unstable_lengths[right] + len(left.removesuffix(word_end))
        unstable_lengths[left] = unstable_lengths[left + right] = max(
            unstable_lengths[left], extended_length
        )
    # The last byte read is always unstable because it may turn out to end the word.
    return max(unstable_lengths.values(), default=0) + 1


class StreamEncoder:
    """Incremental encoder that accepts word bytes in arbitrary chunks and emits stable tokens when its buffer fills.

    It buffers at most ``capacity`` bytes, a limit determined by the merge list and independent of word length.
    """

    def __init__(self, ranks: Ranks, word_end: str = ""):
        self.lookahead = required_lookahead(ranks, word_end)
        self.capacity = 2 * self.lookahead + max(
            (len(left + right) for left, right in ranks), default=1
        )
        self.pending = ""
        self._ranks, self._word_end = ranks, word_end

    def feed(self, symbols: str) -> Iterator[str]:
        """Consume the next chunk of the current word and yield tokens that are followed by a full lookahead."""
        start = 0
        while len(symbols) - start > (free_space := self.capacity - len(self.pending)):
            self.pending += symbols[start : start + free_space]
            start += free_space
            yield from self._take_stable()
        self.pending += symbols[start:]

    def end_word(self) -> Iterator[str]:
        """Flush the buffer. Merges never cross a word boundary, so all pending tokens are stable."""
        symbols, self.pending = list(self.pending), ""
        if symbols:
            symbols[-1] += self._word_end
        return self._tokens(symbols)

    def _take_stable(self) -> list[str]:
        stable_tokens, consumed = [], 0
        for token in self._tokens(list(self.pending)):
            if consumed + len(token) + self.lookahead > len(self.pending):
                break
            stable_tokens.append(token)
            consumed += len(token)
        self.pending = self.pending[consumed:]
        return stable_tokens

    def _tokens(self, symbols: list[str]) -> Iterator[str]:
        merge_symbols(symbols, self._ranks)
        return filter(None, symbols)


class StreamDecoder:
    """Incremental decoder that accepts ids in arbitrary chunks and buffers up to three bytes of a partial character.

    ``token_bytes`` maps each id to its bytes. The first ``lead`` bytes of the stream are a leading
    separator and are dropped. Invalid UTF-8 is replaced with U+FFFD.
    """

    def __init__(self, token_bytes: np.ndarray, lead: int = 0):
        self._spellings = token_bytes
        self._lead = lead
        self._unfinished = b""

    def feed(self, ids: Sequence[int]) -> str:
        """Return the characters completed by ``ids``, skipping out-of-vocabulary ids."""
        ids = np.asarray(ids, np.int64)
        data = b"".join(
            self._spellings[ids[(ids >= 0) & (ids < len(self._spellings))]].tolist()
        )
        if data and self._lead:
            data, self._lead = data[self._lead :], 0
        return self._advance(data, final=False)

    def finish(self) -> str:
        return self._advance(b"", final=True)

    def _advance(self, data: bytes, final: bool) -> str:
        data = self._unfinished + data
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text


class Codec:
    """Encoder and decoder for a vocabulary.

    Decoding follows the tokenizer file: if it defines no decoder, the raw vocabulary tokens are joined
    with spaces. Set ``readable`` to decode them to text instead, with a space after each word.
    """

    def __init__(self, vocabulary: Vocabulary, readable: bool = False):
        self.vocabulary = vocabulary
        self._encoder = StreamEncoder(vocabulary.ranks, vocabulary.word_end)
        self._readable = readable or vocabulary.has_decoder

    def encode(self, text: str) -> array:
        ids = array("i")
        encoder = self._encoder
        token_to_id = self.vocabulary.ids.__getitem__
        for word in self.vocabulary.words(text):
            if isinstance(word, int):
                ids.append(word)
            else:
                ids.extend(map(token_to_id, encoder.feed(word)))
                ids.extend(map(token_to_id, encoder.end_word()))
        return ids

    def decoder(self) -> StreamDecoder:
        return StreamDecoder(self._spellings, lead=0 if self._readable else 1)

    def decode(self, ids: Sequence[int]) -> str:
        decoder = self.decoder()
        chunks = [
            decoder.feed(ids[start : start + _IDS_PER_CHUNK])
            for start in range(0, len(ids), _IDS_PER_CHUNK)
        ]
        return "".join(chunks) + decoder.finish()

    def encode_all(self, texts: pa.Array) -> pa.Array:
        pieces = self.vocabulary.pieces(texts)
        data, offsets = pieces.joined(self._encode_each(pieces.distinct))
        ids = data.view(np.int32)
        return pa.ListArray.from_arrays((offsets // ids.itemsize).astype(np.int32), ids)

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        rows = (
            pc.drop_null(row.values).to_numpy() if row.is_valid else ()
            for row in id_lists
        )
        return pa.array([self.decode(ids).encode() for ids in rows], pa.string())

    @cached_property
    def _encode_each(self) -> ArrowLruCache:
        return ArrowLruCache(
            lambda pieces: pa.array(
                [self.encode(piece).tobytes() for piece in pieces], pa.binary()
            ),
            CACHE_BYTES,
        )

    @cached_property
    def _spellings(self) -> np.ndarray:
        vocabulary = self.vocabulary
        char_to_byte = byte_alphabet()
        token_to_id = vocabulary.ids | vocabulary.special_ids
        token_bytes = np.full(max(token_to_id.values()) + 1, b"", object)
        for token, token_id in token_to_id.items():
            if not self._readable:
                token_bytes[token_id] = f" {token}".encode()
            elif token in vocabulary.special_ids:
                token_bytes[token_id] = token.encode()
            else:
                stem = token.removesuffix(vocabulary.word_end)
                token_bytes[token_id] = bytes(
                    map(char_to_byte.__getitem__, stem)
                ) + b" " * (stem != token)
        return token_bytes


def with_token_ids(
    docs: DataFrame, tokenizer_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``token_ids`` by encoding each full text with the given tokenizer file, without adding BOS or EOS tokens.

    Null text is treated as empty and has no ids. Rows are encoded independently, so duplicates are preserved
    and empty input stays empty. An existing ``token_ids`` column is replaced. No shuffle is required.
    """
    codec = docs.sparkSession.sparkContext.broadcast(Codec(Vocabulary(tokenizer_path)))
    return docs.withColumn(
        "token_ids",
        apply_to_texts(
            lambda texts: codec.value.encode_all(texts), text_col, "array<int>"
        ),
    )


def with_decoded_text(
    docs: DataFrame,
    tokenizer_path: str | Path,
    ids: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Add or replace ``decoded`` by decoding ``ids``. Null and unknown ids are skipped; a null list counts as empty."""
    codec = docs.sparkSession.sparkContext.broadcast(
        Codec(Vocabulary(tokenizer_path), readable)
    )
    return docs.withColumn(
        "decoded",
        apply_to_arrays(
            lambda id_lists: codec.value.decode_all(id_lists), ids, "string"
        ),
    )


def with_round_trip(
    docs: DataFrame,
    tokenizer_path: str | Path,
    text_col: str = "text",
    readable: bool = False,
) -> DataFrame:
    """Combine ``with_token_ids`` and ``with_decoded_text`` in a single pass through the Python workers."""
    codec = docs.sparkSession.sparkContext.broadcast(
        Codec(Vocabulary(tokenizer_path), readable)
    )

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode_all(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode_all(ids)], ["ids", "decoded"]
        )

    result = docs.withColumn(
        "token_ids",
        apply_to_texts(encode_and_decode, text_col, "ids array<int>, decoded string"),
    )
    return result.withColumns(
        {"token_ids": col("token_ids.ids"), "decoded": col("token_ids.decoded")}
    )
