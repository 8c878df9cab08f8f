"""Live pacing of impression contracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flightbook.functions.pacing import IS_IMPRESSION_CONTRACT, pacing_columns
from flightbook.functions.sql_text import exprs, literal
from flightbook.operators.delivery import normalize_contract_terms
from flightbook.operators.joins import prefilter_by_keys, aggregate_by_keys
from flightbook.sources.versioned import VersionedTable
from flightbook.streaming.history import DeliveryHistory
from flightbook.streaming.ledger import ReportLedger

_ENDING_MONTH = "coalesce(date_format(flight_end, 'yyyy-MM'), 'open') AS ending_month"


class LivePacing:
    """Maintains each impression contract's pacing at an as-of date, from history and the stream.

    History is aggregated once, and each batch then applies only its deltas. The table is
    partitioned by flight end month, and a batch overwrites only the partitions whose totals
    change, which avoids rewriting the completed contracts of earlier years.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        line_items: DataFrame,
        history_df: DataFrame,
        as_of: date,
    ):
        self.path = path
        self.as_of = literal(as_of)
        terms_df = normalize_contract_terms(line_items).filter(IS_IMPRESSION_CONTRACT)
        self.contracts = terms_df.selectExpr("*", _ENDING_MONTH)
        delivery_df = prefilter_by_keys(
            self._up_to_date(history_df), self.contracts, "line_item_id"
        )
        self.ledger = ReportLedger(
            spark,
            f"{path}/ledger",
            DeliveryHistory(spark, f"{path}/history", delivery_df),
        )
        self.pacing = VersionedTable(spark, f"{path}/pacing", "ending_month")
        if not self.pacing.exists():
            self.pacing.replace(self._paced(self.contracts, self.ledger.history.read()))
        elif self.pacing.current().partition_by != self.pacing.partition_by:
            self.pacing.replace(self._paced(self.contracts, self._stored_totals()))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.pacing.has_batch(batch_id):
            return
        deltas_df = self.ledger.post(self._up_to_date(batch_df), batch_id)
        net_deltas_df = aggregate_by_keys(
            deltas_df, ["line_item_id"], "sum(sign * impressions) AS impressions"
        )
        nonzero_deltas_df = net_deltas_df.filter("impressions <> 0")
        affected_df = self.contracts.join(
            nonzero_deltas_df, "line_item_id", "left_semi"
        )
        months = [
            row.ending_month
            for row in affected_df.select("ending_month").distinct().collect()
        ]
        contracts_df = self.contracts.filter(self.contracts.ending_month.isin(months))
        pacing_df = self._paced(
            contracts_df, nonzero_deltas_df.union(self._stored_totals(months))
        )
        self.pacing.replace_partitions(pacing_df, months, batch_id)

    def read(self) -> DataFrame:
        return self.pacing.read().drop("ending_month")

    def _stored_totals(self, months: list[str] | None = None) -> DataFrame:
        stored_df = self.pacing.read(months)
        return stored_df.selectExpr(
            "line_item_id", "delivered_impressions_to_date AS impressions"
        )

    def _up_to_date(self, delivery_df: DataFrame) -> DataFrame:
        return delivery_df.filter(f"event_date_local <= {self.as_of}")

    def _paced(self, contracts_df: DataFrame, impressions_df: DataFrame) -> DataFrame:
        totals_df = impressions_df.groupBy("line_item_id").agg(
            *exprs("sum(impressions) AS served")
        )
        return (
            contracts_df.join(totals_df, "line_item_id", "left")
            .selectExpr(
                "line_item_id",
                "ending_month",
                "coalesce(served, 0) AS delivered_impressions_to_date",
                *pacing_columns(self.as_of),
            )
            .selectExpr(
                "line_item_id",
                "expected_impressions_to_date",
                "delivered_impressions_to_date",
                "pacing_ratio",
                "shortfall_to_date_impressions",
                "revenue_at_risk_usd",
                "ending_month",
            )
            .hint("rebalance", "ending_month")
        )
