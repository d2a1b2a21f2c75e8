"""Shared pytest fixtures for the Spark session and delivery folders."""

from itertools import count

import pytest

from playmart.session import build_session
from playmart.sources.scratch import scratch_scope
from tests import awkward
from tests.support import SimulatedJobFailure, sample_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Tests run many tiny queries, so JIT compilation time matters more than peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large UTC offset and DST expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def _own_scratch_space(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    originals = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            originals.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in originals.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins to get the plans used for large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def stop_at(monkeypatch):
    """Raise `SimulatedJobFailure` on a function's nth call, running it first if `after` is set."""

    def inject_failure(target, name: str, call: int = 1, after: bool = False) -> None:
        original = getattr(target, name)
        call_counter = count(1)

        def wrapper(*args, **kwargs):
            if next(call_counter) != call:
                return original(*args, **kwargs)
            if after:
                original(*args, **kwargs)
            raise SimulatedJobFailure(name)

        monkeypatch.setattr(target, name, wrapper)

    return inject_failure


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return sample_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_delivery(
        tmp_path_factory.mktemp("awkward"), awkward.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_delivery(tmp_path_factory.mktemp("empty"), {})
