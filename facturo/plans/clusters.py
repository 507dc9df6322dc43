"""Companies that are probably one customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facturo.functions.ids import object_id
from facturo.functions.names import comparable_name
from facturo.operators.graph import connected_components
from facturo.plans.quality import embedded_entities


def company_duplicate_clusters(billings: DataFrame, societies: DataFrame) -> DataFrame:
    """Companies linked, to any depth, by a shared billing id or an identical entity legal name.

    Tokens are ``id:<billing id>`` for collection entities and ``raison:<name>``
    (trimmed, Unicode upper case) for collection and embedded entities. Only
    tokens carried by two or more companies can link anything, so the others
    are dropped before the label propagation.
    """
    companies = societies.select(F.col("_id").alias("node"))
    owned = billings.select(object_id(F.col("companyId")).alias("node"), "id", "raison").join(companies, "node")
    embedded = embedded_entities(societies).select(F.col("holder").alias("node"), "raison")
    links = (
        owned.where(F.col("id").isNotNull()).select("node", F.concat(F.lit("id:"), F.col("id")).alias("token"))
        .unionByName(
            owned.select("node", "raison")
            .unionByName(embedded)
            .where(F.col("raison").isNotNull())
            .select("node", F.concat(F.lit("raison:"), comparable_name(F.col("raison"))).alias("token"))
        )
        .distinct()
    )
    shared = links.groupBy("token").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2).select("token")
    components = connected_components(links.join(shared, "token", "left_semi"))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    sized = components.join(sizes.where(F.col("cluster_size") >= 2), "component")
    return sized.select(
        F.col("node").alias("companyId"), F.col("component").alias("cluster_id"), "cluster_size"
    )
