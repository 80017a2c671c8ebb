"""Groups of facilities that are linked through shared owners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wardlake.functions.facility import ADEQUATE_HOURS, filter_valid_ccn
from wardlake.operators.components import MAX_EDGES_IN_TASK, connected_components
from wardlake.operators.joins import salted_join
from wardlake.sources.scratch import ScratchSpace


def find_ownership_groups(
    owners: DataFrame,
    providers: DataFrame,
    adequate_hours: float = ADEQUATE_HOURS,
    max_edges_in_task: int = MAX_EDGES_IN_TASK,
) -> DataFrame:
    """Return each owned facility with its group's minimum ``ccn``, size and understaffed facility count.

    Each facility is linked to its owner's minimum ``ccn``. This keeps the edge count linear in the
    number of facilities per owner, whereas linking all pairs would be quadratic.
    """
    ownerships = filter_valid_ccn(owners, pad=False).select("ccn", "owner_id")
    valid_ownerships = ownerships.filter(col("owner_id").isNotNull())
    min_ccn_by_owner = valid_ownerships.groupBy("owner_id").agg(F.min("ccn").alias("b"))
    edges = salted_join(
        valid_ownerships, min_ccn_by_owner, ["owner_id"], spread_by=["ccn"]
    ).selectExpr("ccn AS a", "b")
    components = connected_components(edges, max_edges_in_task)

    understaffed = providers.filter(col("nurse_hours") < adequate_hours).select(
        "ccn", lit(1).alias("understaffed")
    )
    members = ScratchSpace(owners.sparkSession).keep(
        ownerships.select("ccn")
        .distinct()
        .join(components.withColumnRenamed("node", "ccn"), "ccn", "left")
        .join(understaffed.distinct(), "ccn", "left")
        .withColumn("component", coalesce("component", "ccn"))
    )
    group_stats = members.groupBy("component").agg(
        F.min("ccn").alias("group_ccn"),
        count("*").alias("group_size"),
        count("understaffed").alias("group_understaffed"),
    )
    return salted_join(
        members.select("ccn", "component"), group_stats, ["component"]
    ).drop("component")
