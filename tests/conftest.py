"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import SAMPLE_FIELDS, SAMPLE_ROWS, create_df
from tidemark.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Spark session in a time zone with DST. Results must not depend on the session time zone."""
    session_dir = tmp_path_factory.mktemp("session")
    settings = {
        "spark.driver.memory": "6g",
        # The JVM's optimizing compiler and NumPy's thread pools only add overhead on small tables.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
        # The default manager spawns several processes per checkpoint file on a local disk.
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(session_dir / "warehouse"),
        # Tests sum stage metrics. Once this limit is hit, Spark evicts even recent skipped stages.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples_root():
    """Root directory of the sample tables at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def billing_dir(samples_root):
    """Directory of the billing tables at the smallest scale factor."""
    return str(samples_root / "sf0.001")


@pytest.fixture(scope="session")
def table_dirs(billing_dir, tmp_path_factory):
    """Directories of the original billing tables and their edge-case variants."""
    edge_case_dir = write_edge_case_tables(billing_dir, tmp_path_factory.mktemp("odd"))
    return {"billing": billing_dir, "odd": edge_case_dir}


@pytest.fixture(params=["billing", "odd"])
def data_dir(request, table_dirs):
    """Data directory, parametrized over the original and edge-case datasets."""
    return table_dirs[request.param]


@pytest.fixture(scope="session")
def sample(spark):
    """Small DataFrame with one column per offset type, covering ties, a gap and invalid offsets."""
    return create_df(spark, SAMPLE_FIELDS, SAMPLE_ROWS)


@pytest.fixture(scope="session")
def sample_path(sample, tmp_path_factory):
    """Path to the sample DataFrame written as a multi-file Parquet dataset."""
    path = str(tmp_path_factory.mktemp("sample") / "table")
    sample.repartition(3).write.parquet(path)
    return path
