import pytest
from pyspark.sql import SparkSession

from ordermill.storage import RunFolder
from ordermill.warehouse import Warehouse
from tests.awkward_data import write_edge_case_folder
from tests.builders import write_data_folder

_THROUGHPUT_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m -Xms4g -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    folder = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", _THROUGHPUT_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.checkpoint.dir", str(folder / "shared"))
        .config("spark.sql.warehouse.dir", str(folder / "catalog"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def run(spark, tmp_path):
    return RunFolder(spark, str(tmp_path))


@pytest.fixture
def next_run(spark, tmp_path):
    return lambda: RunFolder(spark, str(tmp_path))


@pytest.fixture
def warehouse(run):
    return Warehouse(run.spark, run.location("warehouse"), f"{run.run_id}_", buckets=3)


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return write_edge_case_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("empty"))
