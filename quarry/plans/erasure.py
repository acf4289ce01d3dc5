"""Erase customers from every table of the customer flow, for good.

The ids are recorded first, in a table of their own that every load into bronze respects, so a later
delivery or refresh cannot bring the customers back. Then all seven tables are written without them and
switched at one moment. A run that stops before that leaves the tables as they were, and can be
repeated as it is.

The tables' older versions still hold the customers: `TableStore.old_paths` names the
folders to delete when no reader uses them any more. A dimension kept by `incremental` is not touched.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_int32
from quarry.operators import scd2
from quarry.operators.sequence import close_gaps
from quarry.plans import customer_flow as flow
from quarry.plans.named_tables import PUBLISHED
from quarry.sources.tables import TableStore

#: Where each table has the customer id as a number; bronze tables have it as text.
ID_COLUMNS = {
    flow.SILVER_CUSTOMER: "cust_id",
    flow.SILVER_COMM: "cust_id",
    flow.QUARANTINE_CUSTOMER: "cust_id_int",
    flow.QUARANTINE_COMM: "cust_id_int",
    flow.DIMENSION: "cust_id",
}


def record_erased(store: TableStore, ids: Iterable[int]) -> None:
    """Add `ids` to the erased customers that loads leave out."""
    new = store.spark.createDataFrame([(i,) for i in sorted(set(ids))], "cust_id int")
    known = store.read(flow.ERASED) if store.exists(flow.ERASED) else new.where("false")
    store.replace(flow.ERASED, known.unionByName(new).distinct())


def erase_customers(store: TableStore, ids: Iterable[int]) -> DataFrame:
    """Erase the customers and return table_name, removed_rows and kept_rows of each table.

    A row goes if its id, read as the silver rules read it, is one of `ids` or of an earlier erasure. No
    other row changes, but for the dimension's surrogate ids, which count its rows anew.
    """
    record_erased(store, ids)
    erased = store.read(flow.ERASED).select(F.col("cust_id").alias("erased_id"))
    before = {name: store.read(table) for name, table in PUBLISHED.items()}
    after = {}
    for name, table in PUBLISHED.items():
        cust_id = F.col(ID_COLUMNS[table]) if table in ID_COLUMNS else parse_int32("cust_id")
        after[table] = before[name].join(erased, cust_id == F.col("erased_id"), "left_anti")
    gone = store.read(flow.DIMENSION).join(erased, F.col("cust_id") == F.col("erased_id"), "left_semi")
    after[flow.DIMENSION] = close_gaps(after[flow.DIMENSION], gone, "scd_row_id", "cust_id").select(*scd2.DIMENSION_COLUMNS)
    store.replace_together(after)

    report = None
    for name, table in PUBLISHED.items():
        held = before[name].agg(F.count(F.lit(1)).alias("held"))
        kept = store.read(table).agg(F.count(F.lit(1)).alias("kept_rows"))
        row = held.crossJoin(kept).select(  # one row each
            F.lit(name).alias("table_name"), (F.col("held") - F.col("kept_rows")).alias("removed_rows"), "kept_rows"
        )
        report = row if report is None else report.unionByName(row)
    return report
