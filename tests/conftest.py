import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = (
    "org_units feeder_lines transformers field_devices meter_points outage_records "
    "customer_outages scada_events load_curves transformer_alarms repair_tickets crew_tasks fault_cause_codes"
).split()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="gm-ckpt-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("gridmetrics-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


# The data sets every expected-result comparison runs on; GM_TEST_SETS narrows them for a quick run.
SETS = os.environ.get("GM_TEST_SETS", "sf0.01,odd").split(",")


@pytest.fixture(scope="session", params=SETS)
def tables(request):
    """(folder, DuckDB connection with every table registered as a view)."""
    import duckdb

    folder = os.path.join(data_dir(), request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield folder, con
    con.close()
