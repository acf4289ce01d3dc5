"""CSV and text files in a folder: layouts, faulty lines, reruns, stopped appends, and names for SQL."""

from __future__ import annotations

import csv
import math
from pyspark.sql import functions as F
from quarry.plans import named_tables
from quarry.plans import customer_flow as flow
from quarry.sources.tables import TableStore

# Files made up for the test, some of them faulty on purpose.
FILES = {
    "plain.csv": "cust_id,event_type,event_ts,reach_via\n1,INSERT,t1,email\n1,INSERT,t1,email\n",
    "quoted.csv": '\r\n"CUST_ID","Event_Type","event_ts","reach_via"\r\n" 2 ","a, ""b""",,""\r\n\r\n3,x,y\r\n4,x,y,z,\r\n',
    "header.csv": "cust_id,event_type,event_ts,reach_via",
    "swapped.csv": "event_type,cust_id,event_ts,reach_via\nINSERT,5,t,sms\n",
    "headless.csv": "6,INSERT,t,sms\n",
    "empty.csv": "",
    "blank.csv": "\n\r\n",
}


def landed(spark, tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()
    for name, text in FILES.items():
        (drop / name).write_bytes(text.encode())
    register = spark.createDataFrame([(n, 2) for n in FILES], "file_name string, announced_rows long")
    return str(drop), register.withColumn("landed_at", F.timestamp_seconds(F.lit(0)))


def test_append_that_was_stopped_leaves_no_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace("t", spark.range(2))
    store.append("t", spark.range(2, 3))
    # Made up: an append whose files were written, but not its mark of completion.
    spark.range(90, 95).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{store.current_path('t')}/load-stopped"
    )
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]
    store.append("t", spark.range(3, 4))
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 3]


def test_named_tables_follow_appends_and_replacements(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    row = "cust_id int, source_file string, ingest_ts timestamp"
    for table in named_tables.PUBLISHED.values():
        store.replace(table, spark.createDataFrame([], row))
    store.append(flow.BRONZE_COMM, spark.createDataFrame([(1, "f", None, "new")], f"{row}, extra string"))
    named_tables.publish(store)
    other = spark.newSession()
    assert {r.table_name: r.row_count for r in named_tables.overview(other).collect()} == {
        name: int(name == "bronze_comm") for name in named_tables.PUBLISHED
    }
    store.replace(flow.BRONZE_COMM, spark.createDataFrame([(1, "f", None), (1, "g", None)], row))
    named_tables.publish(store)
    found = other.sql("SELECT count(*), count(DISTINCT cust_id) FROM bronze_comm").first()
    assert tuple(found) == (2, 1)
