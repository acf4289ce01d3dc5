"""One timeline from two histories: what was known about a customer, and how to reach them, at any time.

Both histories are intervals of their own. Every start of a version in either one cuts a
customer's time into pieces, and a piece holds what was valid in each history from there on. Since a
version lasts until the customer's next one, that is the last version at or before the cut. It is
carried along the order of (customer, time), over range partitions, so that a
customer with a large share of all versions is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.sequence import with_neighbours
from quarry.sources.feeds import CUSTOMER_ATTRIBUTES

TIMELINE_COLUMNS = ["cust_id", "valid_from", "valid_to", "scd_row_id", *CUSTOMER_ATTRIBUTES, "reach_via"]


def preference_timeline(dimension: DataFrame, preferences: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per piece of a customer's time: its bounds, the dimension version and the channel valid in it.

    Versions that last no time are left out. Before a customer's first version its columns are NULL,
    and so is the channel before the first preference. The last piece is open (valid_to NULL).
    Neighbouring pieces with equal values stay apart. Preferences of customers who are not in the
    dimension are left out.
    """
    lasting = F.col("eff_end").isNull() | (F.col("eff_end") > F.col("eff_start"))
    version = F.struct("cust_id", "scd_row_id", *CUSTOMER_ATTRIBUTES)
    channel = F.struct("cust_id", "reach_via")
    # Of the versions with one start exactly one lasts, so a start has one row from each history at most.
    versions = dimension.where(lasting & F.col("cust_id").isNotNull()).select("cust_id", "eff_start", version.alias("version"))
    # The preferences are joined with the customers, not the timeline, which has all attributes.
    channels = preferences.where(lasting).join(dimension.select("cust_id").distinct(), "cust_id", "left_semi")
    channels = channels.select("cust_id", "eff_start", channel.alias("channel"))
    starts = versions.unionByName(channels, allowMissingColumns=True)
    pieces = with_neighbours(
        starts,
        [F.col("cust_id").asc_nulls_first(), F.col("eff_start").asc_nulls_first(), F.col("version").isNull().asc()],
        following={"next": F.struct("cust_id", "eff_start")},
        known={"version": "version", "channel": "channel"},
        partitions=partitions,
    )

    def own(column: str, value: str) -> Column:
        return F.when(F.col(f"{column}.cust_id") == F.col("cust_id"), F.col(f"{column}.{value}")).alias(value)

    # Where both histories have a version with one start, the second row knows both.
    same_start = F.struct("cust_id", "eff_start").eqNullSafe(F.col("next"))
    return pieces.where(~same_start).select(
        "cust_id",
        F.col("eff_start").alias("valid_from"),
        own("next", "eff_start").alias("valid_to"),
        *[own("version", c) for c in ["scd_row_id", *CUSTOMER_ATTRIBUTES]],
        own("channel", "reach_via"),
    ).select(*TIMELINE_COLUMNS)
