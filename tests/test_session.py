"""Where checkpoints and stored tables go."""

from __future__ import annotations

import os

import pytest

from hrlens import session
from hrlens.sources.extracts import read_extract


class StubContext:
    def __init__(self, master):
        self.master = master
        self.applicationId = f"app-{master}"
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, value):
        self.dir = value


class StubConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class StubSession:
    def __init__(self, master, values=None):
        self.sparkContext = StubContext(master)
        self.conf = StubConf(values or {})


def test_session_setting_wins():
    spark = StubSession("yarn", {session.CHECKPOINT_CONF: "hdfs:///shared/ckpt"})
    assert session.checkpoint_dir(spark) == "hdfs:///shared/ckpt"
    assert session.warehouse_dir(spark) == "hdfs:///shared/ckpt/hrlens-tables"


def test_cluster_without_setting_is_refused():
    with pytest.raises(ValueError):
        session.checkpoint_dir(StubSession("yarn"))


def test_local_session_without_setting_gets_one_private_folder():
    spark = StubSession("local[2]")
    first = session.checkpoint_dir(spark)
    assert os.path.isdir(first) and spark.sparkContext.getCheckpointDir() == first
    assert session.checkpoint_dir(spark) == first


def test_warehouse_setting_overrides_location():
    spark = StubSession("local[2]", {session.WAREHOUSE_CONF: "/data/warehouse"})
    assert session.warehouse_dir(spark) == "/data/warehouse"


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_extracts_are_read_by_url_whatever_their_format(spark, tmp_path, fmt):
    # Made-up exit note with a line break and quotes.
    note = 'left for a "better" offer,\nas she said'
    df = spark.createDataFrame([("V1", note)], "event_id string, termination_reason string")
    where = f"file://{tmp_path}"
    if fmt == "csv":
        df.write.csv(f"{where}/fct_employee_events.csv", header=True, escape='"')
    else:
        df.write.parquet(f"{where}/fct_employee_events.parquet")
    assert [tuple(row) for row in read_extract(spark, where, "fct_employee_events").collect()] == [("V1", note)]
