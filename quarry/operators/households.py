"""Customers who share a phone number or an e-mail address, directly or through others.

Sharing a value is not written out as pairs: everyone with the value is linked to the smallest
customer id that has it, so links never outnumber the values. The links are then rearranged until
everybody in a household is linked to its smallest id. Two steps take turns: the first hands the larger
neighbours of a customer on to the smallest one, the second the smaller ones. Each shortens
chains by about half, and neither brings a customer's links together in one task: a step is one
minimum per customer and one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import materialised


def shared_value_links(customers: DataFrame, columns: list[str]) -> DataFrame:
    """(a, b) with a > b: each customer and the smallest one with an equal value in a column; NULL and '' link nobody."""
    links = None
    for column in columns:
        held = customers.where(F.col(column) != "").select("cust_id", F.col(column).alias("value"))
        least = materialised(held.groupBy("value").agg(F.min("cust_id").alias("b")))
        found = held.join(least, "value").where("cust_id > b").select(F.col("cust_id").alias("a"), "b")
        links = found if links is None else links.unionByName(found)
    return links.distinct()


def _handed_on(links: DataFrame, larger: bool) -> DataFrame:
    """Links from each customer's larger (or smaller) neighbours to its smallest one, itself included."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = around.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    if larger:  # stored before the join, so that Spark can split the links of a customer with very many neighbours
        least = materialised(least)
    moved = around.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return materialised(moved.where("a > b").distinct())


def smallest_connected(links: DataFrame) -> DataFrame:
    """(a, b): every id in `links` (a > b) but the smallest of its group, and that smallest id."""
    links = materialised(links)
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links
        seen = state
        links = _handed_on(_handed_on(links, larger=True), larger=False)


def households(current: DataFrame, shared: tuple[str, ...] = ("email", "phone")) -> DataFrame:
    """cust_id, household_id (the smallest id in the household) and members, one row per customer of `current`.

    Values are compared exactly as they stand. A customer who shares nothing is a household of one.
    """
    customers = materialised(current.select("cust_id", *shared))
    groups = smallest_connected(shared_value_links(customers, list(shared)))
    placed = customers.select("cust_id").join(groups.withColumnRenamed("a", "cust_id"), "cust_id", "left")
    placed = placed.select("cust_id", F.coalesce("b", "cust_id").alias("household_id"))
    sizes = materialised(placed.groupBy("household_id").agg(F.count(F.lit(1)).alias("members")))
    return placed.join(sizes, "household_id").select("cust_id", "household_id", "members")
