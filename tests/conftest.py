import os
from pathlib import Path

import pytest

from churn_spark.domain import LIFETIME, WEEKLY
from churn_spark.functions.dates import AS_OF_ENV_VAR
from churn_spark.models.storage import load_model
from churn_spark.session import build_session
from tests.support import AS_OF


@pytest.fixture(scope="session", autouse=True)
def pinned_clock():
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setenv(AS_OF_ENV_VAR, AS_OF.isoformat())
        yield


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("local[*]", spark_conf)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def lifetime_model(spark, small):
    return load_model(spark, small, LIFETIME)


@pytest.fixture(scope="session")
def weekly_model(spark, small):
    return load_model(spark, small, WEEKLY)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so small data spans several shuffle partitions, as large data would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
