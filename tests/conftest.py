import os
from contextlib import ExitStack

import pytest

from daybook.session import build_session
from tests import odd_tables
from tests.build import changed_settings

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "daybook-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(changed_settings(spark, settings))


def data_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the data folder {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_data():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(spark, tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)
