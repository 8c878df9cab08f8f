"""Schemas for all input tables, with columns in order."""

_LINE_ITEM_SCHEMA = {
    "line_item_id": "string",
    "campaign_id": "string",
    "pricing_model": "string",
    "rate": "decimal(18,4)",
    "contracted_impressions": "bigint",
    "discount_pct": "decimal(18,4)",
    "flight_start": "date",
    "flight_end": "date",
}

_DELIVERY_SCHEMA = {
    "line_item_id": "string",
    "event_date_local": "date",
    "impressions": "bigint",
    "clicks": "bigint",
    "media_cost_usd": "decimal(18,2)",
    "billing_month": "string",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "advertisers": {
        "advertiser_id": "string",
        "advertiser_name": "string",
        "parent_advertiser_id": "string",
    },
    "campaigns": {
        "campaign_id": "string",
        "advertiser_id": "string",
        "campaign_name": "string",
        "market": "string",
        "timezone": "string",
        "start_date": "date",
        "end_date": "date",
    },
    "line_items": _LINE_ITEM_SCHEMA,
    "delivery_daily": _DELIVERY_SCHEMA,
    "billing_adjustments": {
        "campaign_id": "string",
        "billing_month": "string",
        "adjustment_usd": "decimal(18,2)",
        "reason": "string",
    },
    "delivery_feed": {
        "message_id": "bigint",
        "received_at": "timestamp",
        **_DELIVERY_SCHEMA,
    },
    "line_item_updates": {
        "update_id": "bigint",
        "received_at": "timestamp",
        **_LINE_ITEM_SCHEMA,
    },
    "extract_lines": {
        "file_name": "string",
        "line_no": "bigint",
        "entity": "string",
        "line_text": "string",
    },
    "metric_plans": {
        "plan_id": "bigint",
        "question": "string",
        "measures": "array<string>",
        "dimensions": "array<string>",
        "filters": "array<struct<dimension: string, allowed: array<string>>>",
        "month_list": "array<string>",
        "totals": "boolean",
        "order_by": "string",
        "descending": "boolean",
        "row_limit": "int",
    },
    "analyst_questions": {"question_id": "bigint", "question": "string"},
}

# The five source tables that the warehouse is built from.
ENTITIES = (
    "advertisers",
    "campaigns",
    "line_items",
    "delivery_daily",
    "billing_adjustments",
)

DELIVERY_COLUMNS = list(_DELIVERY_SCHEMA)
LINE_ITEM_COLUMNS = list(_LINE_ITEM_SCHEMA)
DELIVERY_DAY_KEYS = ["line_item_id", "event_date_local"]


def get_schema_ddl(table_name: str) -> str:
    """Return a table's schema as a DDL string for Spark readers."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SCHEMAS[table_name].items()
    )
