from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spatewatch.llm import queries
from spatewatch.llm.tables import store
from spatewatch.llm.vocabulary import tokenizer_file
from tests.llm.support import read_parquet_rows, with_conflicting_columns
from tests.support import collect_rows


def test_each_stage_processes_previous_stage_output(spark, odd_corpus):
    docs = with_conflicting_columns(queries.read_table(spark, odd_corpus, "documents"))
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, odd_corpus), name)
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )

    unique_ids = Counter([*range(60), 82, None])
    assert (
        ids_by_stage["quality_rules"]
        == ids_by_stage["quality_classifier"]
        == unique_ids + Counter([5, 80, 81])
    )
    assert ids_by_stage["near_duplicates"] == unique_ids
    assert (
        set(ids_by_stage["source_mix"]) <= set(unique_ids)
        and max(ids_by_stage["source_mix"].values()) == 2
    )
    assert ids_by_stage["bpe_encoding"] == ids_by_stage["source_mix"]


def test_classifier_stage_filters_out_low_quality_documents(spark, odd_corpus):
    docs = queries.read_table(spark, odd_corpus, "documents").filter("doc_id < 80")
    filtered = corpus_pipeline.apply_quality_classifier(spark, docs, odd_corpus)
    assert {row.doc_id for row in filtered.collect()} == set(range(60))


def test_pipeline_cleans_mixes_and_encodes_stored_documents(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(data_dir, "documents")
    }
    result = collect_rows(corpus_pipeline.run_pipeline(spark, data_dir))
    reference_tokenizer = Tokenizer.from_file(
        str(tokenizer_file(queries.ENCODING_TOKENIZER))
    )
    assert all(
        row["token_ids"]
        == reference_tokenizer.encode(
            texts[row["doc_id"]], add_special_tokens=False
        ).ids
        for row in result
    )

    output_ids = {row["doc_id"] for row in result}
    assert (
        len({texts[doc_id] for doc_id in output_ids})
        == len(output_ids)
        > len(texts) / 2
    )
    assert not output_ids & {
        row["doc_id"]
        for row in read_parquet_rows(data_dir, "labels")
        if row["quality"] == 0
    }
    assert len(result) / len(output_ids) == pytest.approx(1.55, abs=0.15)


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    result = corpus_pipeline.run_pipeline(spark, empty_corpus)
    assert result.count() == 0 and {"doc_id", "token_ids"} <= set(result.columns)
