import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from beatledger.sources.code_file import CodeFile
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.samples import CODE_FILE_TEXT


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.shuffle.partitions", "4")
        # Results must not depend on the session time zone, so test in one with daylight saving time.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(spark, data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "realistic": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="session")
def code_file(tmp_path_factory) -> CodeFile:
    path = tmp_path_factory.mktemp("codes") / "codes.csv"
    path.write_text(CODE_FILE_TEXT)
    return CodeFile(str(path))


@pytest.fixture(scope="session")
def codes(spark, code_file):
    return code_file.load(spark)
