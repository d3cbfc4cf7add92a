"""Fixtures shared by the tests."""

import os

import pytest

from tallyhouse.operators import joins
from tallyhouse.session import temporary_settings
from tallyhouse.sources.warehouse import Warehouse
from tests import samples
from tests.support import build_local_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return build_local_session()


@pytest.fixture
def warehouse(spark, tmp_path):
    """An empty warehouse."""
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def many_slices(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture(params=["small batch", "large batch"])
def either_batch_size(request, monkeypatch):
    """Run once with the batch keys broadcast, and once with them over the broadcast threshold."""
    if request.param == "large batch":
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory):
    """A data directory with five orders whose expected results were computed by hand."""
    return write_tables(tmp_path_factory.mktemp("small_shop"), samples.SMALL_SHOP)


@pytest.fixture(scope="session")
def messy_shop(tmp_path_factory):
    """A data directory with nulls, duplicate rows, duplicate keys and skewed keys."""
    return write_tables(
        tmp_path_factory.mktemp("messy_shop"), samples.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    """A data directory in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty_shop"), {})


def pytest_configure(config):
    config.addinivalue_line("markers", "thorough: runs only if THOROUGH_TESTS is set")


def pytest_collection_modifyitems(config, items):
    """Deselect tests that rerun every query on additional datasets unless THOROUGH_TESTS is set."""
    if not os.environ.get("THOROUGH_TESTS"):
        deselected = [item for item in items if item.get_closest_marker("thorough")]
        config.hook.pytest_deselected(items=deselected)
        items[:] = [item for item in items if item not in deselected]
