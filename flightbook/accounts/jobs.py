"""Account jobs that read a folder of input tables or a published warehouse."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.accounts import hierarchy
from flightbook.warehouse.store import open_book


def advertiser_roots(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each account's root brand, flagging dangling parent references and cycles.

    The marts follow one parent link. This job traverses the full hierarchy and reports the depth.
    """
    return hierarchy.resolve_root_accounts(open_book(spark, folder)["advertisers"])


def advertiser_family_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up billed revenue through the full account hierarchy.

    Each row has the account's own revenue and its total including all descendants.
    """
    return hierarchy.roll_up_account_revenue(open_book(spark, folder))


def brand_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Find clusters of accounts that probably belong to the same client.

    Accounts are connected by parent links and by matching names, ignoring case and extra
    whitespace. If a cluster has multiple brands, reports split its revenue across them.
    """
    return hierarchy.find_duplicate_clusters(open_book(spark, folder)["advertisers"])
