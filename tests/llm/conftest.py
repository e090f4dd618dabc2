"""Spark session fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tallybook.llm.frames import BROADCAST_THRESHOLD_KEY
from tallybook.scale.sizing import TASK_ROWS_SETTING


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Return a session with broadcast joins disabled and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    session.conf.set(TASK_ROWS_SETTING, "32")
    session.conf.set(BROADCAST_THRESHOLD_KEY, "0")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def session(request):
    return request.getfixturevalue(request.param)
