"""Shared fixtures for Spark sessions and raw extract directories."""

import pytest

from tests import network
from tests.support import get_sample_dir, start_session, write_extracts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Return a session that treats every table as too large to broadcast and uses a time zone with DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    return session


@pytest.fixture(params=["spark", "spark_at_scale"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return write_extracts(
        spark, tmp_path_factory.mktemp("odd"), network.make_edge_case_network()
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_extracts(spark, tmp_path_factory.mktemp("empty"), {})
