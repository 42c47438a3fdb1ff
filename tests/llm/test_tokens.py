"""Tests for token counting, encoding and decoding, using the ``tokenizers`` library as the reference."""

import hashlib
import itertools
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spatewatch.llm import queries
from spatewatch.llm.streaming_bpe import (
    Codec,
    StreamEncoder,
    required_lookahead,
    with_decoded_text,
    with_token_ids,
)
from spatewatch.llm.token_counts import TokenCounter, with_token_counts
from spatewatch.llm.vocabulary import Vocabulary, merge_symbols, tokenizer_file
from tests.llm.made_up import EDGE_CASE_TEXTS
from tests.llm.support import (
    create_documents_df,
    get_physical_plan,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key

BYTE_LEVEL = queries.COUNTING_TOKENIZER
WORD_LEVEL = queries.ENCODING_TOKENIZER
FRAGMENTS = [
    *" \n\t.,'!<|aZ1é\xa0\u2003\u0301Σ洪",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<|startoftext|>",
]
TRICKY_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL])
def rivals(request):
    path = tokenizer_file(request.param)
    vocabulary = Vocabulary(path)
    return Tokenizer.from_file(str(path)), TokenCounter(vocabulary), Codec(vocabulary)


def apply_merges_sequentially(symbols, merges):
    for left, right in merges:
        merged = []
        for symbol in symbols:
            merged.append(
                merged.pop() + symbol
                if merged and (merged[-1], symbol) == (left, right)
                else symbol
            )
        symbols = merged
    return symbols


def generate_random_merges(rng, word_end):
    non_final_tokens, merges = ["a", "b"], []
    known_tokens = [
        *non_final_tokens,
        *(letter + word_end for letter in non_final_tokens),
    ]
    while len(merges) < 9:
        left = rng.choice(non_final_tokens)
        right = rng.choice(known_tokens)
        if left + right not in known_tokens and len(left + right) < 6:
            merges.append((left, right))
            known_tokens.append(left + right)
            non_final_tokens += [left + right] * (right in non_final_tokens)
    return {pair: rank for rank, pair in enumerate(merges)}


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TRICKY_TEXT, min_size=1, max_size=4))
def test_count_encode_and_decode_match_reference_tokenizer(rivals, texts):
    reference, counter, codec = rivals
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert counter.count_all(pa.array(texts)).to_pylist() == list(map(len, expected))
    assert codec.encode_all(pa.array(texts)).to_pylist() == expected
    assert list(map(codec.decode, expected)) == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_merges_lowest_rank_leftmost_pair_first():
    symbols = list("aaabcaaaa")
    assert (
        merge_symbols(
            symbols, {("b", "c"): 0, ("a", "a"): 1, ("a", "b"): 2, ("aa", "aa"): 3}
        )
        == 5
    )
    assert list(filter(None, symbols)) == ["aa", "a", "bc", "aaaa"]


def test_required_lookahead_follows_merge_chains_of_increasing_rank():
    right_to_left_ranks = {
        pair: rank
        for rank, pair in enumerate([("d", "e"), ("c", "d"), ("b", "c"), ("a", "b")])
    }
    assert required_lookahead(right_to_left_ranks) == 5
    assert (
        required_lookahead({pair: -rank for pair, rank in right_to_left_ranks.items()})
        == 2
    )
    with pytest.raises(ValueError, match="no lookahead"):
        required_lookahead({("ab", "a"): 0, ("a", "b"): 1})


@pytest.mark.parametrize("word_end", ["", "$"])
def test_stream_encoder_matches_whole_word_bpe_with_bounded_buffer(word_end):
    rng = random.Random(1)
    for _ in range(300):
        ranks = generate_random_merges(rng, word_end)
        word = "".join(rng.choices("ab", k=300))
        tokens = []
        encoder = StreamEncoder(ranks, word_end)
        for chunk in itertools.batched(word, rng.randint(1, 90)):
            tokens += encoder.feed("".join(chunk))
            assert len(encoder.pending) <= encoder.capacity < 100
        assert [*tokens, *encoder.end_word()] == apply_merges_sequentially(
            [*word[:-1], word[-1] + word_end], ranks
        )


def test_encodes_words_much_longer_than_lookahead(rivals):
    reference, _, codec = rivals
    rng = random.Random(2)
    subwords = sorted(
        token for token in codec.vocabulary.ids if token.isascii() and token.isalpha()
    )
    for word in (
        "".join(rng.choices(subwords, k=5000)),
        "".join(rng.choices("-=*._", k=9000)),
        "😂" * 3001,
    ):
        assert (
            codec.encode(word).tolist()
            == reference.encode(word, add_special_tokens=False).ids
        )


def test_incremental_decoding_handles_characters_split_across_tokens(rivals):
    reference, _, codec = rivals
    ids = [
        *reference.encode("น้ำ 👩‍👧 洪水").ids,
        *random.Random(3).choices(range(600), k=2000),
    ]
    decoder = codec.decoder()
    assert "".join(
        decoder.feed([token_id]) for token_id in ids
    ) + decoder.finish() == reference.decode(ids, False)


def test_readable_decoding_returns_normalized_plain_text():
    codec = Codec(Vocabulary(tokenizer_file(WORD_LEVEL)), readable=True)
    assert codec.decode(codec.encode("Überflutung  in 洪水")) == "überflutung in 洪水 "


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(tokenizer_file(BYTE_LEVEL).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "other.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="supported kind"):
        Vocabulary(tmp_path / "other.json")


def test_round_trip_preserves_text_and_other_columns(spark):
    path = tokenizer_file(BYTE_LEVEL)
    docs_df = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_TEXTS)
    ).coalesce(1)
    result_df = with_decoded_text(
        with_token_ids(with_token_counts(docs_df, path), path), path
    )
    assert "Exchange" not in get_physical_plan(result_df)
    for doc_id, row in collect_by_key(result_df, "doc_id").items():
        assert (row["decoded"], row["n_tokens"]) == (
            EDGE_CASE_TEXTS[doc_id] or "",
            len(row["token_ids"]),
        )
        assert row["row"] == row["odd.name"] == "mine"


def test_null_and_unknown_ids_are_skipped(spark):
    token_ids_df = spark.createDataFrame(
        [(0, None), (1, [64, None, -1, 10**6, 65])], "doc_id long, token_ids array<int>"
    )
    decoded_df = with_decoded_text(token_ids_df.coalesce(1), tokenizer_file(BYTE_LEVEL))
    assert collect_by_key(decoded_df, "doc_id", "decoded") == {0: "", 1: "ab"}


def test_token_counts_query_matches_reference_tokenizer(spark, corpus):
    reference = Tokenizer.from_file(str(tokenizer_file(BYTE_LEVEL)))
    expected = []
    for row in read_parquet_rows(corpus, "documents"):
        token_count = len(reference.encode(row["text"] or "", add_special_tokens=False))
        expected.append(
            (
                row["doc_id"],
                len((row["text"] or "").encode()),
                token_count,
                token_count > 1024,
            )
        )
    assert sorted(
        map(tuple, queries.token_counts(spark, corpus).collect()), key=repr
    ) == sorted(expected, key=repr)


def test_round_trip_query_matches_reference_tokenizer(spark, corpus):
    reference = Tokenizer.from_file(str(tokenizer_file(WORD_LEVEL)))
    expected = []
    for row in read_parquet_rows(corpus, "documents"):
        ids = reference.encode(row["text"] or "", add_special_tokens=False).ids
        expected.append(
            (
                row["doc_id"],
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(reference.decode(ids, False)),
            )
        )
    assert sorted(
        map(tuple, queries.token_round_trip(spark, corpus).collect()), key=repr
    ) == sorted(expected, key=repr)
