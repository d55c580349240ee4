import os
from pathlib import Path

import pytest

from tests.made_up import Maker, write_folder
from tillbook.session import TASK_ROWS_SETTING, build_session
from tillbook.sources.store import Store

pytest.register_assert_rewrite("tests.laws")


def pytest_addoption(parser):
    parser.addoption(
        "--seed", type=int, default=1, help="seed of the made-up dirty data"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # Test jobs are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped(spark):
    """Return a session with a low rows-per-task limit, so that even small groups are split."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "16")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_folder(pytestconfig, tmp_path_factory) -> str:
    tables = Maker(pytestconfig.getoption("seed", 1)).tables()
    return write_folder(tmp_path_factory.mktemp("dirty"), tables)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))
