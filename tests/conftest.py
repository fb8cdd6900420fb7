import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hubbub.operators import skew
from hubbub.schemas import TABLE_SCHEMAS
from hubbub.session import build_session
from tests import samples
from tests.support import create_arrow_table, get_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir}",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        # Days and hours must be computed in UTC regardless of the session time zone, so test with an unusual offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow one retry per task, since a cluster also retries failed tasks.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def lookups(spark, tmp_path_factory) -> str:
    """Return a directory containing only the small handwritten lookup tables."""
    return write_tables(tmp_path_factory.mktemp("lookups"), **samples.LOOKUP_TABLES)


@pytest.fixture(scope="session")
def tables(spark, tmp_path_factory) -> str:
    """Return a directory containing the smallest test tables, with handwritten edge-case rows appended."""
    data_dir = tmp_path_factory.mktemp("tables")
    for name, schema in TABLE_SCHEMAS.items():
        source = os.path.join(get_data_dir("sf0.001"), f"{name}.parquet")
        target = data_dir / f"{name}.parquet"
        if name in samples.EDGE_CASE_ROWS:
            edge_cases = create_arrow_table(samples.EDGE_CASE_ROWS[name], schema)
            pq.write_table(
                pa.concat_tables(
                    [pq.read_table(source).cast(edge_cases.schema), edge_cases]
                ),
                target,
            )
        else:
            shutil.copyfile(source, target)
    return str(data_dir)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-data code paths: disable broadcasting and salt keys that have only a few rows."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 5)


@pytest.fixture(params=["broadcast", "salted"])
def either_size(request):
    if request.param == "salted":
        request.getfixturevalue("as_if_large")
