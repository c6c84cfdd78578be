"""Network analysis jobs that run on a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bankstrata.features.risk import risk_features
from bankstrata.network import identity, transfers
from bankstrata.reporting import SCORING_DATE
from bankstrata.scratch import materialise
from bankstrata.sources.connectors import FolderSource
from bankstrata.tables import ACCOUNTS, FLAGS, TRANSACTIONS, Book


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts connected by transfers, so that they can be investigated as one case."""
    edges = transfers.build_transfer_edges(
        FolderSource(spark, data_dir).current(TRANSACTIONS)
    )
    return transfers.find_account_components(edges)


def transfer_hops_from_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfer hops to each account from the nearest one whose holder has a severe flag."""
    source = FolderSource(spark, data_dir)
    edges = transfers.build_transfer_edges(source.current(TRANSACTIONS))
    return transfers.hops_from_flags(
        edges, source.current(ACCOUNTS), source.current(FLAGS)
    )


def transfer_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a risk feature per account by propagating risk along incoming transfers."""
    source = FolderSource(spark, data_dir)
    edges = transfers.build_transfer_edges(source.current(TRANSACTIONS))
    return transfers.network_risk(
        edges, source.current(ACCOUNTS), source.current(FLAGS)
    )


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer id to a person id, shared by ids registered under variants of a name."""
    return identity.resolve_people(FolderSource(spark, data_dir).read(ACCOUNTS.name))


def person_risk_features(
    spark: SparkSession, data_dir: str, scoring_date: date = SCORING_DATE
) -> DataFrame:
    """Compute risk features per person, so that a duplicate id cannot hide balances or flags."""
    source = FolderSource(spark, data_dir)
    id_mapping = materialise(identity.resolve_people(source.read(ACCOUNTS.name)))
    book = Book.load(source.current)
    resolved_book = book._replace(
        accounts=identity.map_to_person_ids(book.accounts, id_mapping),
        flags=identity.map_to_person_ids(book.flags, id_mapping),
    )
    return risk_features(resolved_book, F.lit(scoring_date)).withColumnRenamed(
        "customer_id", "person_id"
    )
