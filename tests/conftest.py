from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from inspect import signature

import pytest
from pyspark.sql import SparkSession

from airshed.session import build_session
from airshed.storage.folders import Folder
from tests import awkward_data
from tests.support import write_dataset

# The JVM's optimising JIT compiler costs more than it saves on thousands of tiny jobs.
JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m "
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
)

_OUTCOME_KEY = pytest.StashKey[Future]()


@pytest.hookimpl(tryfirst=True)
def pytest_pyfunc_call(pyfuncitem: pytest.Function) -> bool | None:
    """Run all selected cases of a ``concurrent`` test in parallel on the first call, then report each in order.

    Small Spark jobs spend most of their time in query planning and leave the cores idle. Concurrent tests
    may only use session-scoped fixtures.
    """
    if not pyfuncitem.get_closest_marker("concurrent"):
        return None
    if _OUTCOME_KEY not in pyfuncitem.stash:
        test_fn = pyfuncitem.function
        fixtures = {
            name: pyfuncitem.funcargs[name] for name in signature(test_fn).parameters
        }
        with ThreadPoolExecutor(6) as pool:
            for item in pyfuncitem.session.items:
                if item.function is test_fn:
                    item.stash[_OUTCOME_KEY] = pool.submit(
                        test_fn, **{**fixtures, **item.callspec.params}
                    )
    pyfuncitem.stash[_OUTCOME_KEY].result()
    return True


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for the duration of one test."""
    original_conf: dict[str, str | None] = {}

    def override_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def failing_write(monkeypatch) -> Callable[[str], AbstractContextManager]:
    """Return a context manager that injects and expects a failure just before a write to the named table commits."""
    original_rename = Folder.rename

    @contextmanager
    def inject_write_failure(table_name: str) -> Iterator[None]:
        def rename_or_fail(folder: Folder, name: str, new_name: str) -> None:
            if str(folder).endswith(f"/{table_name}"):
                raise OSError("made-up storage failure")
            original_rename(folder, name, new_name)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up storage failure"
        ):
            patch.setattr(Folder, "rename", rename_or_fail)
            yield

    return inject_write_failure


@pytest.fixture(scope="session")
def network_dir() -> str:
    """Return the path to a realistic dataset of about fifty stations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["awkward_dir", "network_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the edge-case and realistic datasets."""
    return request.getfixturevalue(request.param)
