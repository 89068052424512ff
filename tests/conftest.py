import os
from pathlib import Path

import pytest

from tests import markets
from tickloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Disable the C2 JIT compiler, which only adds overhead for thousands of tiny test jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory, sample_dir) -> str:
    """Write a small market dataset of data quality edge cases, with the sample's saved models."""
    data_dir = tmp_path_factory.mktemp("odd")
    return markets.write(
        data_dir, markets.make_edge_case_market(), models_from=sample_dir
    )


@pytest.fixture(scope="session")
def signal_dir(tmp_path_factory) -> str:
    """Write a market dataset whose labels can be learned from its tick data."""
    return markets.write(
        tmp_path_factory.mktemp("signal"), markets.make_signal_market()
    )
