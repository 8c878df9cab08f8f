"""Live revenue per campaign and month."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.decimals import round_to_cents
from flightbook.functions.sql_text import exprs
from flightbook.operators.delivery import price_delivery
from flightbook.sources.versioned import VersionedTable
from flightbook.streaming.ledger import ReportLedger

_GROUP_KEYS = ("campaign_id", "reporting_month")

# Maps each running sum to its SQL type and per-row expression. Non-null rows are counted so that
# a sum reverts to null when the last of them is retracted.
_SUM_MEASURES = {
    "delivery_rows": ("bigint", "1"),
    "measured_rows": ("bigint", "int(impressions IS NOT NULL)"),
    "priced_rows": ("bigint", "int(gross_revenue_usd IS NOT NULL)"),
    "impressions": ("bigint", "impressions"),
    "gross_revenue_usd": ("decimal(38,6)", "gross_revenue_usd"),
    "net_revenue_usd": ("decimal(38,6)", "net_revenue_usd"),
}


class LiveRevenue:
    """Maintains revenue totals incrementally, retracting rows superseded by a restatement.

    A batch overwrites only the month partitions that it changes. Retractions are priced from
    `line_items`, so use a new output path when contract terms change.
    """

    def __init__(self, spark: SparkSession, path: str, line_items: DataFrame):
        self.path = path
        self.line_items = line_items
        self.ledger = ReportLedger(spark, f"{path}/ledger")
        measures_ddl = ", ".join(
            f"{name} {dtype}" for name, (dtype, _) in _SUM_MEASURES.items()
        )
        self.totals = VersionedTable(
            spark, f"{path}/totals", "reporting_month"
        ).create_if_missing(
            f"campaign_id string, reporting_month string, {measures_ddl}"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.totals.has_batch(batch_id):
            return
        priced_df = price_delivery(
            self.ledger.post(batch_df, batch_id), self.line_items
        )
        months = self.ledger.months_changed()
        deltas_df = priced_df.selectExpr(
            *_GROUP_KEYS, *(f"sign * {expr}" for _, expr in _SUM_MEASURES.values())
        )
        sum_exprs = [
            f"CAST(sum({name}) AS {dtype}) AS {name}"
            for name, (dtype, _) in _SUM_MEASURES.items()
        ]
        totals_df = (
            self.totals.read(months)
            .union(deltas_df)
            .groupBy(*_GROUP_KEYS)
            .agg(*exprs(*sum_exprs))
        )
        self.totals.replace_partitions(totals_df, months, batch_id)

    def read(self) -> DataFrame:
        return self.totals.read().selectExpr(
            *_GROUP_KEYS,
            "delivery_rows",
            "IF(measured_rows > 0, impressions, NULL) AS impressions",
            f"IF(priced_rows > 0, {round_to_cents('gross_revenue_usd')}, NULL) AS gross_revenue_usd",
            f"IF(priced_rows > 0, {round_to_cents('net_revenue_usd')}, NULL) AS net_revenue_usd",
        )
