import os
from pathlib import Path

import pytest

from debtdrift import limits
from debtdrift.session import build_session
from debtdrift.sources.rules import ConceptRules
from debtdrift.sources.tables import TableFolder
from debtdrift.sources.warehouse import Warehouse
from tests.awkward import make_edge_case_tables
from tests.rows import settings, write_input_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test inputs are too small to benefit from full JIT optimization or large memory pages.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables at all three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rules() -> ConceptRules:
    return ConceptRules.standard()


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory) -> TableFolder:
    """Small edge-case input tables with ties, gaps, invalid dates and malformed documents."""
    return TableFolder(
        spark,
        write_input_tables(
            tmp_path_factory.mktemp("awkward"), **make_edge_case_tables()
        ),
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def split_up(spark):
    """Lower the size limits so small inputs use the salted, shuffled and range-partitioned plans."""
    overrides = {
        limits.BROADCAST_ROWS.setting: "4",
        limits.JOIN_ROWS_PER_KEY.setting: "5",
        limits.SORT_ROWS_PER_TASK.setting: "7",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
