"""Revenue movement, invoice schedule and backlog reports from the marts."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from flightbook.functions.decimals import (
    round_to_cents,
    exact_total,
    from_micros,
    mul_div,
)
from flightbook.functions.pacing import net_value
from flightbook.functions.periods import (
    is_month,
    month_end,
    month_of,
    month_start,
    months_from,
)
from flightbook.functions.pricing import PRICE_COLUMNS
from flightbook.functions.sql_text import exprs, literal
from flightbook.reports.revenue import billing_by_campaign, with_brand_name
from flightbook.warehouse.book import Book

# A line item's contribution to each metric, given its net revenue in the current month (`net`) and
# the previous month (`before`). Each is null if the line item had no revenue in that month.
_MOVEMENT_EXPRS = {
    "previous_usd": "before",
    "started_usd": "IF(before IS NULL, net, NULL)",
    "grown_usd": "greatest(net - before, 0)",
    "shrunk_usd": "least(net - before, 0)",
    "ended_usd": "IF(net IS NULL, -before, NULL)",
    "net_revenue_usd": "net",
}


def _sum_by_brand_month(
    df: DataFrame, book: Book, amount_exprs: dict[str, str]
) -> DataFrame:
    """Sum each amount by brand and month, pre-aggregating by ID before joining brand names."""
    totals_by_id_df = df.groupBy("parent_advertiser_id", "reporting_month").agg(
        *exprs(*(f"sum({expr}) AS {name}" for name, expr in amount_exprs.items()))
    )
    return (
        with_brand_name(totals_by_id_df, book)
        .groupBy("brand", "reporting_month")
        .agg(
            *exprs(
                *(
                    f"{round_to_cents(exact_total(name))} AS {name}"
                    for name in amount_exprs
                )
            )
        )
    )


def compute_monthly_movement(book: Book) -> DataFrame:
    """Compute the month-over-month change in each brand's net revenue, through the as-of month.

    The change is split by line items that started, grew, shrank or ended. Before rounding, the
    previous month's revenue plus these four components equals the current month's net revenue.
    """
    keys = ("line_item_id", "parent_advertiser_id", "reporting_month")
    next_month = month_of("add_months(date(reporting_month || '-01'), 1)")
    month_over_month_df = (
        book.select("fct_delivery_daily", *keys, "net_revenue_usd")
        .groupBy(*keys)
        .agg(*exprs("sum(net_revenue_usd) AS earned"))
        .filter("earned IS NOT NULL")
        .selectExpr(
            "line_item_id",
            "parent_advertiser_id",
            f"stack(2, reporting_month, earned, NULL, {next_month}, NULL, earned)"
            " AS (reporting_month, net, before)",
        )
        .filter(f"reporting_month <= '{book.as_of:%Y-%m}'")
        .groupBy(*keys)
        .agg(*exprs("max(net) AS net", "max(before) AS before"))
    )
    return _sum_by_brand_month(month_over_month_df, book, _MOVEMENT_EXPRS)


def build_invoice_schedule(book: Book) -> DataFrame:
    """Compute invoices per campaign and month, carrying credits forward instead of refunding them.

    A month whose credits exceed its revenue is invoiced at 0, and the remaining credit offsets
    later months. The cumulative invoiced amount is therefore the running maximum of cumulative
    billed revenue. A malformed month cannot be ordered, so it keeps its billed revenue and its
    other amounts are null.
    """
    window_spec = "PARTITION BY campaign_id, misfiled ORDER BY reporting_month"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    credit_balance = f"greatest(max(billed_so_far) {running_window}, 0) - billed_so_far"
    amount_exprs = {
        "credit_brought_usd": "brought",
        "invoice_usd": "greatest(billed_revenue_usd - brought, 0)",
        "credit_carried_usd": "carried",
    }
    return (
        billing_by_campaign(book)
        .selectExpr(
            "*", f"IF({is_month('reporting_month')}, NULL, reporting_month) AS misfiled"
        )
        .selectExpr("*", f"sum(billed_revenue_usd) {running_window} AS billed_so_far")
        .selectExpr("*", f"{credit_balance} AS carried")
        .selectExpr("*", f"lag(carried, 1, 0) OVER ({window_spec}) AS brought")
        .selectExpr(
            "campaign_id",
            "reporting_month",
            "billed_revenue_usd",
            *(
                f"IF(misfiled IS NULL, {expr}, NULL) AS {name}"
                for name, expr in amount_exprs.items()
            ),
        )
    )


def _future_months_sql(start_date: date, num_months: int) -> str:
    """Return SQL that generates a (`reporting_month`, `month_first`, `month_last`) row per month."""
    month_structs = [
        f"({literal(month)}, {literal(month_start(month))}, {literal(month_end(month))})"
        for month in months_from(start_date, num_months)
    ]
    return f"inline(array({', '.join(month_structs)})) AS (reporting_month, month_first, month_last)"


def compute_backlog(book: Book, months: int) -> DataFrame:
    """Compute booked but unrecognised net revenue by brand and month after the as-of date.

    A flat fee contributes its monthly rate, prorated for a month already in progress. An impression
    contract contributes its undelivered volume, spread evenly over the remaining flight days.
    Flights missing a start or end date cannot be scheduled and are excluded.
    """
    start_date = book.as_of + timedelta(days=1)
    shortfall_df = book.select(
        "fct_line_items", "line_item_id", "shortfall_full_contract_impressions"
    )
    flight_months_df = (
        book["dim_line_items"]
        .filter("pricing_model IN ('CPM', 'FLAT_FEE') AND flight_start <= flight_end")
        .filter(f"flight_end >= {literal(start_date)}")
        .join(shortfall_df.toDF("line_item_id", "owed"), "line_item_id")
        .selectExpr(
            "*",
            *PRICE_COLUMNS,
            f"greatest(flight_start, {literal(start_date)}) AS resumes",
        )
        .selectExpr("*", _future_months_sql(start_date, months))
        .filter("month_last >= resumes AND month_first <= flight_end")
    )
    # Round cumulative rather than monthly volumes so that no impressions are lost to rounding.
    cumulative_volumes = [
        mul_div("owed", times=days, over="days_left")
        for days in ("days_by_end", "days_before")
    ]
    monthly_volume = " - ".join(cumulative_volumes)
    gross_fee = mul_div(
        "rate_units", times="100 * (days_by_end - days_before)", over="fee_days"
    )
    net_fee = from_micros(
        f"fee - {mul_div('fee', times='discount_ppm', over=1_000_000)}"
    )
    schedule_df = flight_months_df.selectExpr(
        "parent_advertiser_id",
        "reporting_month",
        "datediff(flight_end, resumes) + 1 AS days_left",
        "greatest(datediff(month_first, resumes), 0) AS days_before",
        "least(datediff(month_last, resumes) + 1, days_left) AS days_by_end",
        "datediff(least(flight_end, month_last), greatest(flight_start, month_first)) + 1"
        " AS fee_days",
        f"IF(pricing_model = 'FLAT_FEE', {gross_fee}, NULL) AS fee",
        f"IF(pricing_model = 'CPM', {monthly_volume}, NULL) AS volume",
        f"{net_fee} AS from_fee",
        f"CAST({net_value('volume')} AS DECIMAL(18,6)) AS from_volume",
    )
    amount_exprs = {
        "flat_fees_usd": "from_fee",
        "impressions_usd": "from_volume",
        "backlog_usd": "coalesce(from_fee, from_volume)",
    }
    return _sum_by_brand_month(schedule_df, book, amount_exprs)
