"""Surface-level text features for any language with whitespace-delimited words."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spatewatch.llm.batches import Pieces, to_byte_buffer, segment_sums

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops_and_commas": ".,",
    "exclamations": "!?",
    "other_marks": "".join(sorted(set(string.punctuation) - set(".,!?"))),
}
_SHORT_TEXT_WORDS = (20, 50, 100)
_WORDS_PER_SEGMENT = 100
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

FEATURES = (
    *(f"short_of_{limit}_words" for limit in _SHORT_TEXT_WORDS),
    "log_word_length",
    "one_letter_words",
    "short_words",
    "long_words",
    *_CHARACTER_CLASSES,
    "repeated_words",
    "repeated_triples",
    "repeated_lines",
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Compute a row of ``FEATURES`` for each full text. All except ``log_word_length`` are fractions in [0, 1].

    Except in short texts, no feature drifts with length, so scoring long documents requires no extrapolation.
    """
    words = Pieces.words(texts)
    lines = Pieces.of_lists(pc.split_pattern(texts, "\n"))
    lengths = pc.utf8_length(words.distinct).to_numpy()
    n_words = words.counts.clip(min=1)
    n_characters = words.total(lengths).clip(min=1)
    word_bytes, offsets = to_byte_buffer(words.distinct)

    def compute_char_fraction(char_class: str) -> np.ndarray:
        is_in_class = np.isin(np.arange(256), list(char_class.encode()))
        return (
            words.total(segment_sums(is_in_class[word_bytes], offsets)) / n_characters
        )

    return np.column_stack(
        [
            *((1 - words.counts / limit).clip(min=0) for limit in _SHORT_TEXT_WORDS),
            np.log(n_characters / n_words),
            words.total(lengths == 1) / n_words,
            words.total((lengths == 2) | (lengths == 3)) / n_words,
            words.total(lengths > 15) / n_words,
            *map(compute_char_fraction, _CHARACTER_CLASSES.values()),
            _repeated_ngram_fraction(words, 1, _WORDS_PER_SEGMENT),
            _repeated_ngram_fraction(words, 3),
            _repeated_ngram_fraction(lines, 1),
        ]
    )


def _repeated_ngram_fraction(
    pieces: Pieces, ngram_size: int, segment_size: int = 2**62
) -> np.ndarray:
    """Return the fraction of each text's pieces that start an n-gram already seen in the same segment."""
    text_indices = pieces.owners
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + ngram_size <= pieces.bounds[1:][text_indices]
    )
    hashes = (
        starts - (starts - pieces.bounds[text_indices[starts]]) % segment_size
    ).astype(np.uint64)
    for i in range(ngram_size):
        hashes = hashes * _HASH_MULTIPLIER + pieces.codes[starts + i].astype(np.uint64)
    order = np.argsort(hashes)
    duplicate_starts = starts[order[1:][np.diff(hashes[order]) == 0]]
    return np.bincount(
        text_indices[duplicate_starts], minlength=len(pieces.counts)
    ) / pieces.counts.clip(min=1)
