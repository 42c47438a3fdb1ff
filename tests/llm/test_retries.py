"""Task retry tests. Each task that reads the input fails once after producing its output, simulating executor loss."""

import pytest
from pyspark import TaskContext

from spatewatch.llm import queries, warc
from spatewatch.llm.near_duplicates import drop_near_duplicates
from spatewatch.llm.quality_rules import keep_by_rules
from spatewatch.llm.url_filter import classify_urls
from spatewatch.llm.vector_duplicates import near_duplicate_vectors
from spatewatch.llm.warc import ArchiveLayout, read_archive, write_archive
from tests.support import assert_tables_equal

OPERATORS = {
    "rules": ("documents", keep_by_rules),
    "near duplicates": ("documents", drop_near_duplicates),
    "mix": ("documents", queries.standard_mix),
    "urls": ("pages", lambda pages_df: classify_urls(pages_df, queries.URL_RULES)),
    "vectors": ("embeddings", near_duplicate_vectors),
}


def inject_one_failure(func):
    def fail_first_attempt(batches, *args):
        yield from func(batches, *args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    return fail_first_attempt


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(spark, odd_corpus, name):
    table_name, operator = OPERATORS[name]
    input_df = queries.read_table(spark, odd_corpus, table_name)
    flaky_df = input_df.repartition(2).mapInArrow(
        inject_one_failure(iter), input_df.schema
    )
    assert_tables_equal(operator(flaky_df).toArrow(), operator(input_df).toArrow())


def test_retried_shard_writes_are_idempotent(spark, odd_corpus, tmp_path, monkeypatch):
    pages_df = queries.read_table(spark, odd_corpus, "pages")
    layout = ArchiveLayout(queries.UNKNOWN_CAPTURE_TIME, 5000)
    expected = write_archive(pages_df, f"{tmp_path}/calm", layout).collect()
    monkeypatch.setattr(
        warc,
        "map_batches",
        lambda df, func, schema: df.mapInArrow(inject_one_failure(func), schema),
    )
    assert write_archive(pages_df, f"{tmp_path}/troubled", layout).collect() == expected
    assert read_archive(spark, f"{tmp_path}/troubled").count() == pages_df.count()
