import uuid

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import EdgeCaseTableGenerator, write_tables
from tests.support import arrow_table
from trendspark.session import build_session
from trendspark.sources.locations import Location


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The optimizing JIT compiler is not worth its overhead for hundreds of tiny queries.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        # Read even small files as multiple partitions to exercise the merging of partial results.
        "spark.sql.files.openCostInBytes": "16k",
        # Results must not depend on the session time zone, so use one far from UTC.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("trendspark-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(seed=1).build()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def root(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def hadoop_only(spark, tmp_path) -> Location:
    """Expose the ``root`` directory through a ViewFS mount table that only the Hadoop client can resolve."""
    name = f"mounts{uuid.uuid4().hex}"
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{name}.link./data", tmp_path.as_uri()
    )
    return Location(spark, f"viewfs://{name}/data")


@pytest.fixture
def table(spark):
    """Create a DataFrame from a schema and rows, given as tuples or as dicts that may omit columns."""

    def create_df(columns: dict[str, str] | str, *rows):
        if isinstance(columns, str):
            columns = dict(column.split() for column in columns.split(","))
        records = [
            row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
        ]
        return spark.createDataFrame(arrow_table(records, columns))

    return create_df


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test."""
    overridden_keys = set()

    def set_conf(settings: dict[str, object]) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def lower_limit(configure):
    """Lower a size limit for one test so that small inputs exercise the large-input code path."""
    # Otherwise AQE would coalesce the small input back into a single partition.
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    return lambda limit, value: configure({limit.key: value})
