"""Build the graph of transfers between accounts and derive risk features from it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankstrata.functions.scales import severity_score
from bankstrata.operators.graph import (
    connected_components,
    propagate_scores,
    shortest_hops,
)
from bankstrata.operators.joins import join_lookup
from bankstrata.scratch import materialise
from bankstrata.tables import UNKNOWN

# Numeric score of the `high` severity level.
HIGH_SEVERITY_SCORE = 3


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Build one edge per internal transfer, from payer to payee, weighted by the amount received.

    A reference code links two legs only if it has exactly one debit and one credit. Legs are
    aggregated rather than self-joined, so a placeholder code on millions of rows is just one group.
    """
    is_debit = F.col("amount") < 0
    is_credit = F.col("amount") > 0
    legs = transactions.filter(
        (F.col("transaction_type") == "transfer")
        & ~F.col("account_id").isin("", UNKNOWN)
        & ~F.col("reference_code").isin("", UNKNOWN)
    )
    return (
        legs.groupBy("reference_code")
        .agg(
            ((F.count_if(is_debit) == 1) & (F.count_if(is_credit) == 1)).alias(
                "is_pair"
            ),
            F.max(F.when(is_debit, F.col("account_id"))).alias("source"),
            F.max(F.when(is_credit, F.col("account_id"))).alias("target"),
            F.max("amount").alias("weight"),
        )
        .filter("is_pair AND source != target")
        .select("source", "target", "weight")
    )


def find_account_components(edges: DataFrame) -> DataFrame:
    """Return the connected component of each account in the graph, ignoring edge direction."""
    return connected_components(edges).toDF("account_id", "group_id", "group_size")


def flagged_accounts(accounts: DataFrame, flags: DataFrame) -> DataFrame:
    """Return accounts whose known holder has an open flag, with the maximum severity as `own`."""
    open_flags = flags.filter(~F.col("resolved") & (F.col("customer_id") != UNKNOWN))
    max_severity = open_flags.groupBy("customer_id").agg(
        F.max(severity_score()).alias("own")
    )
    joined = join_lookup(accounts, max_severity, ["customer_id"], "inner")
    return joined.select(F.col("account_id").alias("node"), "own")


def hops_from_flags(
    edges: DataFrame, accounts: DataFrame, flags: DataFrame
) -> DataFrame:
    """Return the fewest hops to each account from one with an open flag rated `high` or above."""
    origins = flagged_accounts(accounts, flags).filter(
        F.col("own") >= HIGH_SEVERITY_SCORE
    )
    return shortest_hops(edges, origins).toDF("account_id", "hops", "nearest_origin")


def network_risk(
    transfer_edges: DataFrame,
    accounts: DataFrame,
    flags: DataFrame,
    iterations: int = 10,
) -> DataFrame:
    """Score each account in the graph, weighting its own risk and its payers' risk equally."""
    edges = materialise(
        transfer_edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    )
    node_ids = edges.select(
        F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    nodes = materialise(
        node_ids.join(flagged_accounts(accounts, flags), "node", "left").fillna(0)
    )
    scores = propagate_scores(edges, nodes, iterations, own_share=0.5)
    return scores.toDF("account_id", "own_risk", "network_risk")
