import os
from pathlib import Path

import pytest

from regsift.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    with pytest.MonkeyPatch.context() as monkeypatch:
        # Tests run many small plans once each, so the JVM's optimizing JIT compiler would only add overhead.
        jvm_options = "-Xmx4g -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        monkeypatch.setenv(
            "_JAVA_OPTIONS", f"{jvm_options} -Dderby.system.home={tmp_dir}"
        )
        session = build_session(
            {
                "spark.master": "local[*]",
                "spark.sql.shuffle.partitions": "8",
                "spark.ui.showConsoleProgress": "false",
                "spark.checkpoint.dir": str(tmp_dir / "shared"),
                "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            }
        )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides the session config for the duration of a test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Disable AQE and automatic broadcast joins so small inputs run like large ones, across many partitions."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def data_dir():
    return Path(os.environ["TEST_DATA_DIR"])
