"""Ad-hoc jobs over a folder that holds input tables or a published warehouse."""

from pyspark.sql import DataFrame, SparkSession

from flightbook.explore.keywords import KeywordInterpreter
from flightbook.explore.questions import QuestionAnswerer
from flightbook.explore.statements import run_statement
from flightbook.functions.decimals import rounded_total
from flightbook.functions.sql_text import exprs
from flightbook.operators.profile import profile_columns
from flightbook.plans.layer import MetricLayer
from flightbook.plans.resolve import Plan
from flightbook.sources.tables import read_table
from flightbook.warehouse.models import MODELS
from flightbook.warehouse.star import connect, foreign_keys
from flightbook.warehouse.store import open_book

# Count distinct days per month with a bitmask to avoid the extra shuffle of count(DISTINCT).
TOP_EARNING_LINE_ITEM_MONTHS = """
WITH earned AS (
    SELECT line_item_id, reporting_month,
           bigint(bit_count(bit_or(shiftleft(1L, day(event_date_local))))) AS delivery_days,
           CAST(sum(net_revenue_usd) AS DECIMAL(38,2)) AS net_revenue_usd
    FROM mart.fct_delivery_daily
    GROUP BY line_item_id, reporting_month
)
SELECT line_item_id, reporting_month, pricing_model, campaign_name, delivery_days, net_revenue_usd
FROM earned
LEFT JOIN (SELECT * FROM mart.dim_line_items WHERE NOT is_unmapped) USING (line_item_id)
LEFT JOIN mart.dim_campaigns USING (campaign_id)
ORDER BY net_revenue_usd DESC NULLS LAST, line_item_id, reporting_month
"""

_DIMENSION_ATTRIBUTES = (
    "parent_advertiser_name",
    "advertiser_name",
    "market",
    "timezone",
    "pricing_model",
)


def mart_select(
    spark: SparkSession, folder: str, statement: str = TOP_EARNING_LINE_ITEM_MONTHS
) -> DataFrame:
    """Run one read-only statement on the marts. The default ranks line item months by net revenue.

    Writes, multiple statements, and reads of files or other schemas are rejected with a reason.
    The result is intended for interactive use and is limited to 5,000 rows.
    """
    return run_statement(open_book(spark, folder), statement)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate delivery by month and by attributes of all four dimensions.

    The fact table is pre-aggregated by its foreign keys, so the four joins process one row per
    line item and month.
    """
    book = open_book(spark, folder)
    fact_fks = [fk for fk in foreign_keys() if fk.start == "fct_delivery_daily"]
    monthly_delivery_df = (
        book["fct_delivery_daily"]
        .groupBy(*(fk.key for fk in fact_fks), "reporting_month")
        .agg(
            *exprs(
                "count(*) AS row_count",
                "sum(impressions) AS served",
                "sum(net_revenue_usd) AS net",
            )
        )
    )
    mapped_items_df = book["dim_line_items"].filter("NOT is_unmapped")
    joined_df = connect(
        book.with_tables(
            fct_delivery_daily=monthly_delivery_df, dim_line_items=mapped_items_df
        ),
        ["fct_delivery_daily", *(fk.end for fk in fact_fks)],
    )
    return joined_df.groupBy(*_DIMENSION_ATTRIBUTES, "reporting_month").agg(
        *exprs(
            "sum(row_count) AS delivery_rows",
            "sum(served) AS impressions",
            f"{rounded_total('net')} AS net_revenue_usd",
        )
    )


def profile_fct_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary statistics for every column of the delivery fact table.

    A single pass yields null counts, ranges, spread, and approximate distinct counts and
    quartiles for initial exploration.
    """
    columns = MODELS["fct_delivery_daily"].columns
    return profile_columns(
        open_book(spark, folder).select("fct_delivery_daily", *columns)
    )


def question_answering(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Answer the saved questions with the metric layer, falling back to validated read-only SQL.

    Each question gets one metadata row with its route, its plan or statement, and notes (including
    the reason if it was declined), plus all of its result rows. The marts are read from
    `warehouse` if provided. The questions are a small hand-written table, so they are collected
    to the driver; the fact tables are not.
    """
    layer = MetricLayer(open_book(spark, warehouse or folder))
    rows = read_table(spark, folder, "metric_plans").fillna({"question": ""}).collect()
    records = [row.asDict(recursive=True) for row in rows]
    interpreter = KeywordInterpreter.for_questions(
        layer, [row["question"] for row in records]
    )
    answerer = QuestionAnswerer(layer, interpreter)
    return answerer.answer_all(
        {
            row["plan_id"]: answerer.read(row["question"], Plan.from_saved(row))
            for row in records
        }
    )


def analyst_answers(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Answer free-text analyst questions, which have no saved plan to fall back on.

    The row layout matches `question_answering`. Requests to modify data or to read anything other
    than the marts are declined, as is any question that cannot be fully parsed.
    """
    layer = MetricLayer(open_book(spark, warehouse or folder).priced())
    questions = dict(
        read_table(spark, folder, "analyst_questions")
        .fillna({"question": ""})
        .collect()
    )
    answerer = QuestionAnswerer(
        layer, KeywordInterpreter.for_questions(layer, questions.values())
    )
    answers_df = answerer.answer_all(
        {qid: answerer.read(text) for qid, text in questions.items()}
    )
    return answers_df.withColumnRenamed("plan_id", "question_id")
