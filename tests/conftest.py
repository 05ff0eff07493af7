import os

import pytest
from pyspark.sql import SparkSession

from reelhouse import session
from reelhouse.tables import SCHEMAS, read_table, table_path


@pytest.fixture(scope="session")
def spark():
    s = (SparkSession.builder.master("local[8]").appName("reelhouse-tests")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.driver.memory", "8g")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    session.configure(s)
    yield s


@pytest.fixture(scope="session")
def data_root():
    base = os.environ["TEST_DATA_DIR"]
    return os.path.join(base, "sf0.01")


@pytest.fixture(scope="session")
def folder_root(spark, data_root, tmp_path_factory):
    """The tables of ``data_root``, each stored as a folder of several files."""
    root = tmp_path_factory.mktemp("folders")
    for name in (*SCHEMAS, "topic_configs", "entity_type_configs", "entity_source_matchers", "topic_type_matchers"):
        read_table(spark, data_root, name).repartition(3).write.parquet(table_path(str(root), name))
    return str(root)


@pytest.fixture
def silent_root(folder_root, tmp_path):
    """The same tables with a feed that has had no message yet."""
    for table in os.listdir(folder_root):
        if table != "inbound_messages.parquet":
            os.symlink(f"{folder_root}/{table}", tmp_path / table)
    (tmp_path / "inbound_messages.parquet").mkdir()
    return str(tmp_path)
