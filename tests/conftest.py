"""Shared fixtures for Spark sessions and input directories."""

from __future__ import annotations

import itertools
import os

import pytest

from tallybook.scale.graphs import EDGE_BATCH_SIZE_SETTING
from tallybook.scale.sizing import TASK_ROWS_SETTING
from tallybook.session import build_session
from tallybook.sources.folders import Folder
from tallybook.sources.published import WRITER_MARKER
from tallybook.sources.tables import COMMITS_DIR
from tests.helpers import write_inputs
from tests.messy import generate_messy_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces large-table code paths: no automatic broadcasts and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set(TASK_ROWS_SETTING, "16")
    session.conf.set(EDGE_BATCH_SIZE_SETTING, "40")
    return session


@pytest.fixture(scope="session")
def sample_inputs():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample inputs in sf0.01",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def messy_inputs(tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    params=[("spark", "sample_inputs"), ("strained_spark", "messy_inputs")],
    ids=["sample", "messy"],
)
def setting(request):
    """Return a session and an input directory, parametrized over the typical case and the worst case."""
    return [request.getfixturevalue(name) for name in request.param]


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that injects a one-time failure just before or just after a commit to the given table."""
    original_mark = Folder.mark

    def inject_failure(table: str, *, committed: bool = False) -> None:
        commit_counter = itertools.count()

        def mark_or_fail(folder: Folder, name: str) -> None:
            should_fail = (
                folder.path.endswith(
                    (f"/{table}/{COMMITS_DIR}", f"/{table}/{WRITER_MARKER}")
                )
                and next(commit_counter) == 0
            )
            if committed or not should_fail:
                original_mark(folder, name)
            if should_fail:
                raise RuntimeError("stopped by the test")

        monkeypatch.setattr(Folder, "mark", mark_or_fail)

    return inject_failure
