from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from donorlens.operators import skew
from donorlens.session import build_session
from tests import awkward
from tests.support import SCHEMAS, append_rows, setting


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local session with an extreme UTC offset, since no result may depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory of small edge-case tables."""
    return append_rows(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Create a data directory in which every table is empty."""
    return append_rows(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))


@pytest.fixture
def easily_crowded(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat keys with more than two rows as hot keys, so that small tables exercise skew handling."""
    monkeypatch.setattr(skew, "MIN_CROWDED_ROWS", 2)


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so that small shuffles keep multiple partitions, as large ones would."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield
