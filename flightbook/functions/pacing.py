"""Pacing expressions that compare delivery with a contract pro-rated evenly over its flight."""

from flightbook.functions.decimals import ratio

# Flight start and end dates are both inclusive.
FLIGHT_DAYS = "(datediff(flight_end, flight_start) + 1)"

IS_IMPRESSION_CONTRACT = "pricing_model = 'CPM' AND contracted_impressions IS NOT NULL"


def net_value(impressions: str) -> str:
    """Compute the unrounded value of `impressions` at the line item's rate after discount.

    The operands are cast to narrower decimals so the product keeps all 13 decimal places.
    """
    return (
        f"CAST(CAST({impressions} AS DECIMAL(19,0)) * rate AS DECIMAL(22,4))"
        " * CAST((1 - coalesce(discount_rate, 0)) * 0.001 AS DECIMAL(15,9))"
    )


def _shortfall(target: str) -> str:
    """Compute the delivery shortfall against `target`, floored at 0; null if `target` is null."""
    return f"{target} - least({target}, delivered_impressions_to_date)"


def pacing_columns(as_of: str) -> tuple[str, ...]:
    """Return pacing select expressions over line item terms and `delivered_impressions_to_date`.

    Without contracted impressions there is no target to pace against, so expected impressions,
    pacing ratio, shortfalls and revenue at risk are null rather than 0.
    """
    elapsed_share = ratio("elapsed_days", FLIGHT_DAYS, 10, precision=18)
    pacing_ratio = ratio(
        "delivered_impressions_to_date", "expected_impressions_to_date", 6, precision=18
    )
    revenue_at_risk = net_value("shortfall_full_contract_impressions")
    return (
        f"greatest(datediff(least(flight_end, {as_of}), flight_start) + 1, 0L) AS elapsed_days",
        f"CAST(least({elapsed_share}, 1) AS DECIMAL(18,10)) AS elapsed_share",
        "CAST(round(CAST(contracted_impressions AS DECIMAL(19,0)) * elapsed_share) AS BIGINT)"
        " AS expected_impressions_to_date",
        f"{pacing_ratio} AS pacing_ratio",
        f"{_shortfall('expected_impressions_to_date')} AS shortfall_to_date_impressions",
        f"{_shortfall('contracted_impressions')} AS shortfall_full_contract_impressions",
        f"CAST({revenue_at_risk} AS DECIMAL(18,6)) AS revenue_at_risk_usd",
    )
