import os
from pathlib import Path

import pytest

from playtally.session import build_session
from tests.awkward_data import ROWS, write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # This zone has a DST gap on 2025-03-09, which exposes unintended time zone conversions.
        "spark.sql.session.timeZone": "America/New_York",
    }
    # Start Spark outside the repository so workers cannot import the library, as on a cluster.
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.chdir(temp_dir)
        session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def typical(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"), **ROWS)


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["typical", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(request.param)
