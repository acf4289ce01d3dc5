"""Named views over the published tables and parameterised SQL previews.

Analysts query the pipeline's tables by name with Spark SQL: `register_views`
makes each table of a store a temporary view of the session, and `preview`
runs a bounded, ordered look at one of them with the view name and row count
passed as SQL parameters (never pasted into the text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.tables import TableStore


def register_views(store: TableStore, names: list[str], prefix: str = "") -> list[str]:
    """Create or replace a temporary view per existing table; return the view names."""
    made = []
    for name in names:
        if store.exists(name):
            store.read(name).createOrReplaceTempView(prefix + name)
            made.append(prefix + name)
    return made


def preview(spark: SparkSession, view: str, order_by: list[str], n: int = 20) -> DataFrame:
    """First n rows of a view in the given column order (ascending, NULL first).

    Column names are checked against the view's columns before they are
    placed in the statement; the view and the row count are parameters.
    """
    known = set(spark.table(view).columns)
    bad = [c for c in order_by if c not in known]
    if bad:
        raise ValueError(f"unknown columns {bad} for view {view}")
    order = ", ".join(f"`{c}` ASC NULLS FIRST" for c in order_by)
    return spark.sql(f"SELECT * FROM IDENTIFIER(:view) ORDER BY {order} LIMIT :n", args={"view": view, "n": n})
