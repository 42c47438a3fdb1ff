import pytest

from spatewatch.operators.joins import BROADCAST_LIMIT_SETTING
from spatewatch.operators.spreading import ROWS_PER_TASK_SETTING
from tests.llm import made_up


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd-corpus"), made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["data_dir", "odd_corpus", "empty_corpus"])
def corpus(request):
    """Parametrize a test over the stored, edge-case and empty corpus directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(configure):
    """Force the large-data code paths: no broadcast joins, salted keys and many small batches."""
    configure(BROADCAST_LIMIT_SETTING, "-1")
    configure(ROWS_PER_TASK_SETTING, "5")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "3")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")


@pytest.fixture
def without_python_workers(spark, monkeypatch):
    """Make any task that needs a Python worker fail."""
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
