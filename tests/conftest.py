import os
from pathlib import Path

import pytest

from stakefile.operators.skew import MAX_GROUP_ROWS_KEY
from stakefile.runtime import build_session
from tests.support.odd_archive import make_edge_case_archive
from tests.support.odd_tables import make_edge_case_warehouse
from tests.support.tables import write_tables

# Short test jobs spend most of their time compiling, rendering query plans and listing directories.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms3g"
)
FAST_SPARK_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.default.parallelism": "4",
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    java_options = f"{FAST_JVM_OPTIONS} -Duser.timezone=UTC -Dderby.stream.error.file={temp_dir}/derby.log"
    settings = {
        **FAST_SPARK_SETTINGS,
        "spark.sql.session.timeZone": "UTC",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.sql.warehouse.dir": f"{temp_dir}/warehouse",
        "spark.checkpoint.dir": f"{temp_dir}/shared",
    }
    # Use all cores and retry a failed task once.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("odd")
    return write_tables(
        output_dir,
        **make_edge_case_warehouse(),
        report_archive=make_edge_case_archive(),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dirs(sample_dir, odd_dir):
    return {"sample": sample_dir, "odd": odd_dir}


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, data_dirs):
    """Parametrize a test over the sample warehouse and the edge-case warehouse."""
    return data_dirs[request.param]


@pytest.fixture
def setting(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_groups(setting):
    """Lower the skew threshold so that a group of a few rows is too large for one task."""
    setting(MAX_GROUP_ROWS_KEY, "3")


@pytest.fixture
def root(tmp_path):
    """Return an output root whose path contains a space."""
    return str(tmp_path / "out put")
