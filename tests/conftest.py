import os
from pathlib import Path

import pytest

from airledger.session import get_session, local_config
from airledger.sources import files
from airledger.sources.files import Location

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from UTC with its own DST transitions. Results must not depend on it."""
    session = get_session(
        {
            **local_config(cores=4),
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def new_run(monkeypatch):
    """Return a function that simulates a process restart by dropping ownership of the paths under a folder."""
    return lambda folder: monkeypatch.setattr(
        files,
        "_made_by_this_run",
        {path for path in files._made_by_this_run if not path.startswith(folder.path)},
    )


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the rest of the test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture
def many_partitions(setting):
    """Disable AQE partition coalescing so that small shuffles span several partitions, as large ones do."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def kill(monkeypatch, new_run, root):
    """Return a function that crashes an action, without cleanup, after it publishes a name containing ``name_part``."""
    publish_as = Location.publish_as

    def run_until_crash(action, name_part: str) -> None:
        def publish_and_crash(source: Location, target: Location) -> None:
            publish_as(source, target)
            if name_part in target.name:
                raise InterruptedError

        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            patched.setattr(Location, "publish_as", publish_and_crash)
            patched.setattr(Location, "discard_if_own", lambda _: None)
            action()
        new_run(root)

    return run_until_crash
