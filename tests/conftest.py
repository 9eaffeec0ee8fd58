import os
from functools import partial

import pytest

from annals.session import SMALL_BYTES, build_session, overridden
from annals.sinks.target import Target
from tests.brute_force.basics import Tables
from tests.helpers import write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.ui.retainedExecutions": "20",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configured(spark):
    """Override Spark session settings for the duration of a ``with`` block."""
    return partial(overridden, spark)


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    """Build small edge-case tables with nulls, duplicates, conflicts and malformed records."""
    return Tables(
        write_tables(
            tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=2)
        )
    )


@pytest.fixture(scope="session")
def sample(data_root):
    return Tables(f"{data_root}/sf0.001")


@pytest.fixture
def as_if_large(configured):
    """Force large-table query plans regardless of input size."""
    with configured({SMALL_BYTES: "0"}):
        yield


@pytest.fixture(params=["odd", "sample"])
def tables(request):
    """Provide the edge-case tables with large-table query plans, and the sample tables with small-table plans."""
    if request.param == "odd":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(spark, tmp_path):
    return Target(spark, str(tmp_path / "target"))
