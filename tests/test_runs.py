"""Tests for query startup retries and state store configuration."""

from types import SimpleNamespace

import pytest

from tidemark.streaming import runs

WORKER_TIMEOUT_MESSAGE = (
    "terminated with exception: Python worker failed to connect back."
)
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def make_failing_writer(*failures):
    """Build a stub writer whose queries terminate immediately, each with the next failure."""
    queries = (
        SimpleNamespace(isActive=False, exception=lambda f=f: f) for f in failures
    )
    return SimpleNamespace(start=lambda: next(queries))


@pytest.mark.parametrize(
    ("failures", "outcome"),
    [
        ((WORKER_TIMEOUT_MESSAGE, WORKER_TIMEOUT_MESSAGE, None), None),
        (("no such table", None), "no such table"),
        (
            (*[WORKER_TIMEOUT_MESSAGE] * runs.MAX_START_ATTEMPTS, None),
            WORKER_TIMEOUT_MESSAGE,
        ),
    ],
    ids=["slow", "faulty", "always slow"],
)
def test_start_retries_only_on_worker_timeout(failures, outcome):
    assert runs.start(make_failing_writer(*failures)).exception() == outcome


def test_state_store_defaults_to_rocksdb_unless_provider_is_set(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4000")
    with runs.use_rocksdb_state_store(session):
        assert "RocksDB" in session.conf.get(STATE_STORE_PROVIDER_KEY)
        assert session.conf.get("spark.sql.shuffle.partitions") == "4000"
    session.conf.set(STATE_STORE_PROVIDER_KEY, "com.example.Store")
    with runs.use_rocksdb_state_store(session):
        assert session.conf.get(STATE_STORE_PROVIDER_KEY) == "com.example.Store"
