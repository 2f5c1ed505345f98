"""Analysis of the bipartite graph of accounts and merchants linked by payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.money import total_amount
from tillwatch.operators.graph import connected_components, personalised_pagerank
from tillwatch.operators.joins import attach
from tillwatch.sources.scratch import materialize

_HAS_ACCOUNT_AND_MERCHANT = "account_number IS NOT NULL AND merchant_id IS NOT NULL"


def find_fraud_rings(labelled: DataFrame) -> DataFrame:
    """Assign each defrauded account to a ring, its connected component over fraud payments.

    The ring id is the lowest account number in the ring. Each of a merchant's accounts is linked to
    the lowest one (the anchor), which connects them without generating every pair.
    """
    links = materialize(
        labelled.filter(f"{_HAS_ACCOUNT_AND_MERCHANT} AND reported_time IS NOT NULL")
        .groupBy("account_number", "merchant_id")
        .agg(F.count("*").alias("frauds"), total_amount().alias("amount"))
    )
    anchors = links.groupBy("merchant_id").agg(F.min("account_number").alias("anchor"))
    links_with_anchor = attach(links, anchors, ["merchant_id"])
    components = connected_components(
        links_with_anchor.select("account_number", "anchor")
    )

    # Count each merchant only for its anchor account to avoid double counting within a ring.
    account_stats = links_with_anchor.groupBy("account_number").agg(
        F.expr("count_if(account_number = anchor) AS merchants"),
        F.sum("frauds").alias("frauds"),
        total_amount("amount").alias("amount"),
    )
    members = materialize(
        account_stats.join(
            components.toDF("account_number", "root"), "account_number", "left"
        ).withColumn("ring_id", F.coalesce("root", "account_number"))
    )
    ring_stats = members.groupBy("ring_id").agg(
        F.count("*").alias("ring_accounts"),
        F.sum("merchants").alias("ring_merchants"),
        F.sum("frauds").alias("ring_frauds"),
        total_amount("amount").alias("ring_amount"),
    )
    return attach(members.select("account_number", "ring_id"), ring_stats, ["ring_id"])


def compute_exposure_scores(
    labelled: DataFrame, iterations: int = 10, restart_prob: float = 0.15
) -> DataFrame:
    """Score accounts and merchants with personalised PageRank seeded on defrauded accounts."""
    # Prefix node ids by type so that account and merchant ids cannot collide.
    links = materialize(
        labelled.filter(_HAS_ACCOUNT_AND_MERCHANT)
        .groupBy(
            F.expr("'a' || account_number AS account"),
            F.expr("'m' || merchant_id merchant"),
        )
        .agg(F.max("label").alias("label"))
    )
    edges = links.selectExpr(
        "stack(2, account, merchant, merchant, account) AS (node, neighbour)"
    )
    defrauded = links.filter("label = 1").selectExpr("account AS node").distinct()
    seeds = defrauded.withColumn("start", F.lit(1 / max(defrauded.count(), 1)))
    return personalised_pagerank(edges, seeds, iterations, restart_prob).selectExpr(
        "IF(startswith(node, 'a'), 'account', 'merchant') AS node_type",
        "substr(node, 2) AS node_id",
        "neighbours",
        "value AS exposure",
    )
