"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library.

The library is used only for normalization and pre-tokenization, so that both follow its own
Unicode tables. BPE merging is implemented in this package.
"""

import json
import os
import re
import string
from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from spatewatch.llm.batches import Pieces, from_byte_buffer, to_byte_buffer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Size of each Python worker's cache of tokenized pieces, enough for about a million entries.
CACHE_BYTES = 32 * 1024 * 1024

Ranks = dict[tuple[str, str], int]

# Preprocessing steps that are compatible with the way ``Vocabulary.pieces`` splits text.
_SUPPORTED_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_SUPPORTED_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
)
_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Covers the UTF-8 lead byte of every Unicode whitespace character.
_WHITE_SPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"
_WORD_TERMINATORS = ".,;:!?\n"


def tokenizer_file(filename: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(folder) / filename


def merge_symbols(symbols: list[str], ranks: Ranks) -> int:
    """Merge adjacent symbols in place, by lowest rank and then leftmost position, and return the merge count.

    A heap holds the candidate pairs, and a doubly linked list tracks the remaining symbols. Each merge
    stores its result at the left index in ``symbols`` and an empty string at the right index.
    """
    get_rank, size = ranks.get, len(symbols)
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    prev_indices = list(range(-1, size - 1))
    next_indices = list(range(1, size + 1))
    num_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if right == size or get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        num_merges += 1
        prev_idx = prev_indices[left]
        next_idx = next_indices[left] = next_indices[right]
        if (
            prev_idx >= 0
            and (rank := get_rank((symbols[prev_idx], merged))) is not None
        ):
            heappush(heap, (rank, prev_idx))
        if next_idx < size:
            prev_indices[next_idx] = left
            if (rank := get_rank((merged, symbols[next_idx]))) is not None:
                heappush(heap, (rank, left))
    return num_merges


def byte_alphabet() -> dict[str, int]:
    """Map each character of the byte-level alphabet to its byte. Printable bytes use their own code point."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(0x100) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(0x100 + i): byte for i, byte in enumerate(non_printable)
    }


class Vocabulary:
    """Tokens, merges and preprocessing steps loaded from a tokenizer file. Only byte-level BPE is accepted."""

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_supported(config):
            raise ValueError(
                f"{path} is not a byte-level BPE tokenizer of a supported kind"
            )
        model = config["model"]
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.ids: dict[str, int] = model["vocab"]
        self.ranks: Ranks = {
            (left, right): rank for rank, (left, right) in enumerate(merge_pairs)
        }
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.has_decoder = config["decoder"] is not None
        self._text_steps = {
            step: config[step] for step in ("normalizer", "pre_tokenizer")
        }

    def pieces(self, texts: pa.Array) -> Pieces:
        """Split texts at guaranteed token boundaries so that identical pieces are tokenized only once.

        Splits occur before a word's leading space, and between an ASCII letter and a word terminator.
        """
        data, text_offsets = to_byte_buffer(texts)
        cannot_start_word = _byte_mask(
            _WHITE_SPACE_LEAD_BYTES
            + bytes(token.encode()[0] for token in self.special_ids)
        )
        space_offsets = np.flatnonzero(data[:-1] == ord(" "))
        terminator_offsets = (
            np.flatnonzero(_byte_mask(_WORD_TERMINATORS.encode())[data[1:]]) + 1
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets[~cannot_start_word[data[space_offsets + 1]]]] = True
        is_boundary[
            terminator_offsets[
                _byte_mask(string.ascii_letters.encode())[data[terminator_offsets - 1]]
            ]
        ] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Pieces.of(
            from_byte_buffer(data, boundaries).view(pa.large_string()),
            np.searchsorted(boundaries, text_offsets),
        )

    def words(self, text: str) -> Iterator[str | int]:
        """Yield pre-tokenized words, encoded as one character per byte, and special token IDs in text order."""
        special_pattern, normalizer, pre_tokenizer = self._text_handling
        for i, part in enumerate(special_pattern.split(text)):
            if i % 2:
                yield self.special_ids[part]
            else:
                for word, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(part) if normalizer else part
                ):
                    yield word

    @cached_property
    def _text_handling(self) -> tuple:
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps({**self._text_steps, "model": empty_model})
        )
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        return special_pattern, tokenizer.normalizer, tokenizer.pre_tokenizer


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.bincount(np.frombuffer(byte_values, np.uint8), minlength=256) > 0


def _is_supported(config: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        return (
            config[section].get(sequence_key, [config[section]])
            if config[section]
            else []
        )

    model = config["model"]
    pre_tokenizers = [
        {option: value for option, value in step.items() if option != "trim_offsets"}
        for step in get_steps("pre_tokenizer", "pretokenizers")
    ]
    suffixes = {"", model.get("end_of_word_suffix") or ""}
    return (
        model["type"] == "BPE"
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        and all(
            symbol + suffix in model["vocab"]
            for symbol in byte_alphabet()
            for suffix in suffixes
        )
        and all(
            step in _SUPPORTED_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(
            step["type"] == "ByteLevel" for step in get_steps("decoder", "decoders")
        )
        and pre_tokenizers in _SUPPORTED_PRE_TOKENIZERS
        and not any(
            any(map(token.get, _UNSUPPORTED_TOKEN_OPTIONS))
            or set(token["content"]) & set(f" {_WORD_TERMINATORS}")
            for token in config["added_tokens"]
        )
    )
