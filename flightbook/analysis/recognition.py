"""Revenue impact of the cleaning and recognition rules."""

from pyspark.sql import DataFrame

from flightbook.functions.decimals import (
    round_to_cents,
    exact_total,
    from_micros,
    mul_div,
)
from flightbook.functions.periods import is_month, month_of
from flightbook.functions.sql_text import exprs, literal
from flightbook.operators.delivery import deduplicate_with_counts, price_delivery
from flightbook.warehouse.book import Book

_RAW_DISCOUNT_MICROS = mul_div(
    "gross_micros", times="bigint(discount_pct * 10000)", over=10_000
)

# Maps each scenario's output column to (predicate for affected rows, net revenue delta per row).
_RULE_SCENARIOS = {
    "net_with_repeats_usd": ("copies > 1", "net_revenue_usd * (copies - 1)"),
    "net_literal_discount_usd": (
        "discount_pct > 1",
        from_micros(f"discount_micros - {_RAW_DISCOUNT_MICROS}"),
    ),
    "net_clamped_usd": (
        "impressions < 0 AND pricing_model = 'CPM'",
        "-net_revenue_usd",
    ),
}


def compute_cleaning_rule_impact(book: Book) -> DataFrame:
    """Compute monthly net revenue as reported and under each alternative cleaning rule.

    The scenarios skip deduplication, skip discount normalization, or clamp negatives to zero.
    """
    priced_delivery = book.by_line_item(
        lambda subset: price_delivery(
            deduplicate_with_counts(subset["delivery_daily"]),
            subset.lookup(subset["line_items"]),
        )
    )
    reported = "sum(net_revenue_usd)"
    totals = {"net_revenue_usd": reported}
    for name, (predicate, delta) in _RULE_SCENARIOS.items():
        totals[name] = f"{reported} + {exact_total(f'IF({predicate}, {delta}, NULL)')}"
    return priced_delivery.groupBy("reporting_month").agg(
        *exprs(
            *(f"{round_to_cents(total)} AS {name}" for name, total in totals.items())
        )
    )


def build_billing_month_bridge(book: Book) -> DataFrame:
    """Return recognised, moved-out, moved-in and booked revenue by campaign and month.

    A missing or malformed billing month falls back to the delivery month.
    """
    keys = ("campaign_id", "reporting_month", "billing_month")
    measure_filters = {
        "recognised_usd": "month = reporting_month",
        "moved_out_usd": "month <> booked_month",
        "moved_in_usd": "month <> reporting_month",
        "booked_usd": "month = booked_month",
    }
    return (
        book.select("fct_delivery_daily", *keys, "net_revenue_usd")
        .groupBy(*keys)
        .agg(*exprs("sum(net_revenue_usd) AS net"))
        .selectExpr(
            "*",
            f"IF({is_month('billing_month')}, billing_month, reporting_month) AS booked_month",
        )
        .selectExpr(
            "*",
            "explode(array_distinct(array(reporting_month, booked_month))) AS month",
        )
        .groupBy("campaign_id", "month")
        .agg(
            *exprs(
                *(
                    f"{exact_total(f'IF({c}, net, NULL)')} AS {n}"
                    for n, c in measure_filters.items()
                )
            )
        )
    )


def compute_flat_fee_true_ups(book: Book) -> DataFrame:
    """Compute true-ups for closed flat-fee months whose recognised gross differs from the fee due.

    A fee is due in full for every month that its flight overlaps, but the daily fact recognises it
    only on days with a delivery row. Unlike the flat-fee data test, this also covers months with
    no delivery rows.
    """
    last_closed_day = f"trunc({literal(book.as_of)} + 1, 'month') - 1"
    flat_fee_items = book["line_items"].filter("pricing_model = 'FLAT_FEE'")
    keys = ("line_item_id", "campaign_id", "reporting_month")
    fees_due = (
        flat_fee_items.selectExpr("*", f"least(flight_end, {last_closed_day}) AS last")
        .filter("flight_start <= last")
        .selectExpr(
            "*",
            "explode(sequence(trunc(flight_start, 'month'), last, INTERVAL 1 MONTH)) AS day",
        )
        .selectExpr("line_item_id", "campaign_id", month_of("day"), "rate", "0")
    )
    daily_revenue = book.focused_on(flat_fee_items).select(
        "fct_delivery_daily",
        *keys,
        "event_date_local",
        "revenue_basis",
        "gross_revenue_usd",
    )
    recognised = daily_revenue.filter(
        f"revenue_basis = 'FLAT_FEE_ALLOCATED' AND event_date_local <= {last_closed_day}"
    ).selectExpr(*keys, "0 AS fee", "gross_revenue_usd AS share")
    return (
        recognised.union(fees_due)
        .groupBy(*keys)
        .agg(
            *exprs(
                f"{round_to_cents(exact_total('fee'))} AS due_usd",
                f"{round_to_cents(exact_total('share'))} AS recognised_usd",
            )
        )
        .selectExpr("*", "due_usd - recognised_usd AS true_up_usd")
        .filter("true_up_usd <> 0")
    )
