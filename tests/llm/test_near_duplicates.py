import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from spatewatch.llm import queries
from spatewatch.llm.alignment import are_similar, count_banded_matches, could_be_similar
from spatewatch.llm.batches import lengths_to_offsets
from spatewatch.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from spatewatch.llm.sketches import order_minhash, shingle_hashes
from tests.llm.made_up import replace_random_words, prose
from tests.llm.support import (
    create_documents_df,
    find_connected_components,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_by_key, collect_rows


def compute_lcs_length(first, second):
    """Compute LCS length with the bit-vector algorithm of Crochemore et al. (2001), which the library does not use."""
    match_masks = Counter()
    row = (1 << len(second)) - 1
    for i, item in enumerate(second):
        match_masks[item] |= 1 << i
    for item in first:
        row = ((row + (row & match_masks[item])) | (row & ~match_masks[item])) & (
            (1 << len(second)) - 1
        )
    return len(second) - row.bit_count()


def compute_similarity(first, second):
    matches = compute_lcs_length(first, second)
    return matches / (len(first) + len(second) - matches)


def find_duplicate_groups_brute_force(texts):
    tokenized = [(text or "").lower().encode().split() for text in texts]
    shingle_lists = [
        [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))]
        for words in tokenized
    ]
    hash_sets = [set(map(hash, shingles)) for shingles in shingle_lists]
    candidate_pairs = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if not hash_sets[a].isdisjoint(hash_sets[b])
    )
    return find_connected_components(
        len(texts),
        [
            (a, b)
            for a, b in candidate_pairs
            if compute_similarity(shingle_lists[a], shingle_lists[b]) >= 0.8
        ],
    )


def compute_signature_agreement(first, second, width=5):
    first_signatures, second_signatures = order_minhash(
        *shingle_hashes(pa.array([first, second]), width), 2000, 3
    )
    return np.mean(first_signatures == second_signatures)


def test_banded_alignment_matches_full_alignment():
    rng = np.random.default_rng(0)
    for _ in range(400):
        first = rng.integers(
            rng.choice([3, 30, 3000]), size=rng.integers(1, 400)
        ).astype(np.uint64)
        second = np.roll(
            first[rng.random(len(first)) < rng.uniform(0.7, 1.1)], rng.integers(60)
        )
        second = np.insert(
            second, rng.integers(len(second) + 1, size=rng.integers(1, 9)), 1
        )
        similarity = compute_similarity(first.tolist(), second.tolist())
        assert count_banded_matches(first, second, 400) == compute_lcs_length(
            first.tolist(), second.tolist()
        )
        assert are_similar(first, second, similarity) and not are_similar(
            first, second, similarity + 1e-4
        )
        assert could_be_similar(
            np.concatenate([first, second]),
            lengths_to_offsets([len(first), len(second)]),
            similarity,
        )[0, 1]


def test_signatures_reflect_overlap_order_and_repetition():
    words = prose(0, 400).split()
    text = " ".join(words)
    swapped = " ".join(words[200:] + words[:200])
    assert compute_signature_agreement(text, text.upper()) == 1
    assert compute_signature_agreement(text, " ".join(words[:321])) == pytest.approx(
        0.8**3, abs=0.05
    )
    assert compute_signature_agreement(text, swapped) == pytest.approx(1 / 4, abs=0.05)
    assert (
        compute_signature_agreement(
            "a " * 90 + "b " * 10, "a " * 10 + "b " * 90, width=1
        )
        < 0.1
    )


def test_stored_document_groups_match_brute_force(spark, data_dir):
    rows = sorted(
        read_parquet_rows(data_dir, "documents"), key=lambda row: row["doc_id"]
    )
    roots = find_duplicate_groups_brute_force([row["text"] for row in rows])
    expected = {row["doc_id"]: rows[root]["doc_id"] for row, root in zip(rows, roots)}
    assert (
        collect_by_key(
            queries.duplicate_documents(spark, data_dir), "doc_id", "group_id"
        )
        == expected
    )


def test_finds_all_duplicates_in_oversized_buckets(spark, as_if_large):
    base = prose(1, 150)
    passage = prose(2, 100)
    long_text_words = prose(3, 600).split()
    outliers = [replace_random_words(base, seed, 5) for seed in range(100, 125)]
    texts = [
        *[base] * 20,
        *(replace_random_words(base, seed, 1 + seed % 4) for seed in range(50)),
        *outliers,
        *(replace_random_words(outlier, 7, 1) for outlier in outliers[:10]),
        *(f"{passage} {prose(seed, 10 + seed % 9)}" for seed in range(200, 240)),
        *(
            " ".join(long_text_words[start : start + 200])
            for start in range(0, 400, 20)
        ),
        " ".join(base.split()[75:] + base.split()[:75]),
    ]
    random.Random(0).shuffle(texts)
    groups = find_near_duplicate_groups(
        create_documents_df(spark, texts), OrderMinHash(block_texts=12)
    )
    assert collect_by_key(groups, "doc_id", "group_id") == dict(
        enumerate(find_duplicate_groups_brute_force(texts))
    )


def test_tiled_comparison_finds_pairs_missed_by_bucket_leaders(spark):
    minhash = OrderMinHash(threshold=0.97, signatures=1, samples=1, block_texts=4)
    passage = prose(4, 1000)
    texts = [f"{passage} {prose(seed // 2, 20)} end{seed}" for seed in range(30)]
    signatures = minhash.sketch(pa.array(texts)).to_pylist()
    expected = {
        i: i - i % 2 if signatures[i] == signatures[i - i % 2] else i for i in range(30)
    }
    assert max(Counter(map(tuple, signatures)).values()) > 20
    assert (
        collect_by_key(
            find_near_duplicate_groups(create_documents_df(spark, texts), minhash),
            "doc_id",
            "group_id",
        )
        == expected
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    long_text = prose(5, 40_000)
    rows = [
        *[(9, prose(1)), (9, prose(1)), (None, prose(1)), (10, prose(1).upper())],
        *[(None, prose(2)), (None, prose(2)), (9, prose(3))],
        *[
            (3, None),
            (2, ""),
            (4, " \n"),
            (5, "two words"),
            (6, "Two  words"),
            (7, "two words more"),
        ],
        *[(20, long_text), (21, replace_random_words(long_text, 0, 300))],
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        rows[i] for i in (0, 4, 6, 8, 10, 12, 13)
    )


@pytest.mark.parametrize("folder", ["odd_corpus", "empty_corpus"])
def test_query_returns_one_row_per_document(spark, request, folder):
    corpus = request.getfixturevalue(folder)
    result = collect_rows(queries.duplicate_documents(spark, corpus))
    assert Counter(row["doc_id"] for row in result) == Counter(
        row["doc_id"] for row in read_parquet_rows(corpus, "documents")
    )
    assert Counter(row["group_id"] for row in result if row["kept"]) == Counter(
        {row["group_id"] for row in result}
    )
