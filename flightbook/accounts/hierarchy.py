"""Root brand resolution, revenue rollups and duplicate detection for advertiser accounts."""

from pyspark.sql import DataFrame

from flightbook.functions.decimals import exact_total
from flightbook.functions.sql_text import exprs
from flightbook.operators.components import connected_components
from flightbook.operators.forest import aggregate_descendants, find_roots
from flightbook.operators.joins import aggregate_by_keys
from flightbook.sources.scratch import materialize
from flightbook.warehouse.book import Book

_EDGE_COLUMNS = ("advertiser_id AS id", "parent_advertiser_id AS parent")
_NORMALIZED_NAME = r"trim(regexp_replace(lower(advertiser_name), '[ \t\r\n]+', ' '))"


def resolve_root_accounts(advertisers: DataFrame) -> DataFrame:
    """Resolve each account's root brand at any depth, or flag its chain as `dangling` or `loop`."""
    root_names = advertisers.selectExpr(
        "advertiser_id AS root", "advertiser_name AS root_name"
    )
    return (
        find_roots(advertisers.selectExpr(*_EDGE_COLUMNS))
        .join(root_names, "root", "left")
        .selectExpr(
            "id AS advertiser_id", "status", "root AS root_id", "root_name", "depth"
        )
    )


def roll_up_account_revenue(book: Book) -> DataFrame:
    """Return each account's own billed revenue and its total including all descendants."""
    billed_revenue = (
        book.select("fct_delivery_daily", "advertiser_id", "net_revenue_usd")
        .union(
            book.select("fct_billing_adjustments", "advertiser_id", "adjustment_usd")
        )
        .toDF("advertiser_id", "amount")
        .groupBy("advertiser_id")
        .agg(*exprs(f"{exact_total('amount')} AS amount"))
    )
    accounts = (
        book["advertisers"]
        .join(billed_revenue, "advertiser_id", "left")
        .selectExpr(*_EDGE_COLUMNS, "coalesce(amount, 0) AS amount")
    )
    return aggregate_descendants(materialize(accounts, "accounts")).toDF(
        "advertiser_id", "own_billed_usd", "family_size", "family_billed_usd"
    )


def find_duplicate_clusters(advertisers: DataFrame) -> DataFrame:
    """Cluster accounts by parent links and by matching names, ignoring case and extra whitespace.

    Multiple brands in a cluster suggest a duplicate client. Accounts that share a name are linked
    to the lowest id rather than pairwise, so a common name adds at most one edge per row.
    """
    ids = advertisers.selectExpr("advertiser_id AS parent_advertiser_id")
    parent_edges = advertisers.join(
        ids, "parent_advertiser_id", "left_semi"
    ).selectExpr(*_EDGE_COLUMNS)
    normalized = advertisers.selectExpr(
        "advertiser_id", f"{_NORMALIZED_NAME} AS name"
    ).filter("name <> ''")
    min_id_by_name = aggregate_by_keys(
        normalized, ["name"], "min(advertiser_id) AS namesake"
    )
    name_edges = normalized.join(min_id_by_name, "name").select(
        "advertiser_id", "namesake"
    )

    components = connected_components(parent_edges.union(name_edges)).toDF(
        "advertiser_id", "component"
    )
    members = advertisers.join(components, "advertiser_id", "left").selectExpr(
        "advertiser_id",
        "coalesce(component, advertiser_id) AS cluster_id",
        "advertiser_id = parent_advertiser_id AS is_brand",
    )
    clusters = aggregate_by_keys(
        members,
        ["cluster_id"],
        "count(*) AS cluster_size",
        "count_if(is_brand) AS brand_count",
    )
    return members.join(clusters, "cluster_id").select(
        "advertiser_id", "cluster_id", "cluster_size", "brand_count"
    )
