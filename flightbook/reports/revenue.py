"""Revenue reports from the marts. Amounts are summed exactly and rounded to cents once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from flightbook.functions import labels
from flightbook.functions.decimals import round_to_cents, exact_total, rounded_total
from flightbook.functions.periods import Quarter, reporting_month_filter
from flightbook.functions.sql_text import exprs, is_in, literal
from flightbook.operators.subtotals import with_subtotals
from flightbook.warehouse.book import Book

_AMOUNT_COLUMNS = ("gross_revenue_usd", "discount_usd", "net_revenue_usd")


def with_brand_name(df: DataFrame, book: Book) -> DataFrame:
    """Add `brand`: the name for each row's `parent_advertiser_id`, or the unattributed label."""
    brands_df = book.select(
        "dim_parent_advertisers", "parent_advertiser_id", "parent_advertiser_name"
    )
    return df.join(brands_df, "parent_advertiser_id", "left").selectExpr(
        f"coalesce(parent_advertiser_name, {literal(labels.UNATTRIBUTED)}) AS brand",
        "*",
    )


def _revenue_by_brand_id(book: Book, months: Sequence[str]) -> DataFrame:
    keys = ("parent_advertiser_id", "reporting_month")
    return (
        book.select("fct_delivery_daily", *keys, "event_date_local", *_AMOUNT_COLUMNS)
        .filter(reporting_month_filter(months))
        .groupBy(*keys)
        .agg(*exprs(*(f"sum({amount}) AS {amount}" for amount in _AMOUNT_COLUMNS)))
    )


def build_quarterly_statement(amounts_df: DataFrame, quarter: Quarter) -> DataFrame:
    """Roll up unrounded amounts by `brand` and `reporting_month`, with brand and grand totals."""
    total_labels = {"brand": labels.ALL_BRANDS, "reporting_month": f"{quarter} TOTAL"}
    return with_subtotals(
        amounts_df,
        total_labels,
        *(
            f"{rounded_total(amount)} AS {amount}"
            for amount in (*_AMOUNT_COLUMNS, "adjustments_usd")
        ),
        f"{round_to_cents('sum(net_revenue_usd) + sum(adjustments_usd)')} AS billed_revenue_usd",
    ).orderBy(*exprs("total_level = 2", "brand", "total_level", "reporting_month"))


def revenue_by_brand(book: Book, quarter: Quarter) -> DataFrame:
    """Compute a quarter's recognised and billed revenue by brand and month.

    Revenue with no brand is reported under the unattributed label, so the grand total covers the
    whole quarter.
    """
    revenue_df = _revenue_by_brand_id(book, quarter.months).selectExpr(
        "*", "0 AS adjustments_usd"
    )
    adjustments_df = (
        book["fct_billing_adjustments"]
        .filter(is_in("billing_month", quarter.months))
        .groupBy("parent_advertiser_id", "billing_month")
        .agg(
            *exprs(
                *(f"0 AS {amount}" for amount in _AMOUNT_COLUMNS), "sum(adjustment_usd)"
            )
        )
    )
    return build_quarterly_statement(
        with_brand_name(revenue_df.union(adjustments_df), book), quarter
    )


def revenue_by_month(book: Book) -> DataFrame:
    """Sum gross revenue, discounts and net revenue per delivery month, sorted by month."""
    aliased_amounts = zip(("gross", "discount", "net"), _AMOUNT_COLUMNS, strict=True)
    return (
        book.select("fct_delivery_daily", "reporting_month", *_AMOUNT_COLUMNS)
        .groupBy("reporting_month")
        .agg(
            *exprs(
                *(
                    f"{rounded_total(amount)} AS {alias}"
                    for alias, amount in aliased_amounts
                )
            )
        )
        .orderBy("reporting_month")
    )


def billing_by_campaign(book: Book) -> DataFrame:
    """Compute billed revenue per campaign and month.

    A month may contain only adjustments, and its total may be negative.
    """
    revenue_df = book.select(
        "fct_delivery_daily", "campaign_id", "reporting_month", "net_revenue_usd"
    )
    adjustments_df = book.select(
        "fct_billing_adjustments", "campaign_id", "billing_month", "adjustment_usd"
    ).withColumnRenamed("billing_month", "reporting_month")
    net_total = exact_total("net_revenue_usd")
    adjustments_total = exact_total("adjustment_usd")
    return (
        revenue_df.filter("campaign_id IS NOT NULL")
        .unionByName(adjustments_df, allowMissingColumns=True)
        .groupBy("campaign_id", "reporting_month")
        .agg(
            *exprs(
                f"{round_to_cents(net_total)} AS net_revenue_usd",
                f"{round_to_cents(adjustments_total)} AS adjustments_usd",
                f"{round_to_cents(f'{net_total} + {adjustments_total}')} AS billed_revenue_usd",
            )
        )
    )


def compute_headline_totals(book: Book) -> DataFrame:
    """Return one row of totals, from gross to billed. Revenue with no campaign cannot be billed."""
    revenue_df = book.select("fct_delivery_daily", "campaign_id", *_AMOUNT_COLUMNS)
    adjustments_df = book.select("fct_billing_adjustments", "adjustment_usd")
    attributed_total = exact_total("IF(campaign_id IS NULL, NULL, net_revenue_usd)")
    adjustments_total = exact_total("adjustment_usd")
    total_exprs = {
        **{amount: exact_total(amount) for amount in _AMOUNT_COLUMNS},
        "attributed_usd": attributed_total,
        "unattributed_usd": f"{exact_total('net_revenue_usd')} - {attributed_total}",
        "adjustments_usd": adjustments_total,
        "billed_revenue_usd": f"{attributed_total} + {adjustments_total}",
    }
    return revenue_df.unionByName(adjustments_df, allowMissingColumns=True).selectExpr(
        *(f"{round_to_cents(expr)} AS {name}" for name, expr in total_exprs.items())
    )


def pivot_net_revenue(book: Book, months: Sequence[str]) -> DataFrame:
    """Pivot net revenue per brand into one `net_YYYY_MM` column per month, plus a total."""
    monthly_exprs = {
        f"net_{month.replace('-', '_')}": (
            f"sum(net_revenue_usd) FILTER (WHERE reporting_month = {literal(month)})"
        )
        for month in months
    }
    total_exprs = {**monthly_exprs, "net_total": "sum(net_revenue_usd)"}
    return (
        with_brand_name(_revenue_by_brand_id(book, months), book)
        .groupBy("brand")
        .agg(
            *exprs(
                *(
                    f"{round_to_cents(expr)} AS {name}"
                    for name, expr in total_exprs.items()
                )
            )
        )
    )


def unpivot_delivery_measures(book: Book) -> DataFrame:
    """Unpivot unrounded delivery totals into one row per campaign, month and non-null measure."""
    keys = ["campaign_id", "reporting_month"]
    measures = ["impressions", "clicks", "media_cost_usd", *_AMOUNT_COLUMNS]
    return (
        book.select("fct_delivery_daily", *keys, *measures)
        .groupBy(*keys)
        .agg(
            *exprs(
                *(f"CAST(sum({name}) AS DECIMAL(38,6)) AS {name}" for name in measures)
            )
        )
        .unpivot(keys, measures, "measure", "value")
        .filter("value IS NOT NULL")
    )


def media_cost_by_billing_month(book: Book) -> DataFrame:
    """Sum media cost by the source's raw billing month, including malformed values."""
    cost_total = rounded_total("media_cost_usd")
    return (
        book.select("fct_delivery_daily", "billing_month", "media_cost_usd")
        .groupBy("billing_month")
        .agg(*exprs("count(*) AS delivery_rows", f"{cost_total} AS media_cost_usd"))
    )
