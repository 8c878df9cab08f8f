"""Warehouse model definitions.

Each model is a single Spark SQL query with a `{name}` placeholder for each input table.
Intermediate models handle cleaning, attribution and pricing; marts select the published columns
and add surrogate keys. All lookups are outer joins, so rows with an unmatched foreign key are kept
with nulls.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from flightbook.functions.keys import composite_key, entity_key
from flightbook.functions.pacing import FLIGHT_DAYS, pacing_columns
from flightbook.functions.pricing import DISCOUNT_RATE, PRICE_COLUMNS, REVENUE_COLUMNS
from flightbook.sources.schemas import DELIVERY_COLUMNS, ENTITIES


@dataclass(frozen=True)
class Model:
    """A named Spark SQL query and its metadata.

    Attributes:
        query: SQL template. In addition to table placeholders, it may contain `{as_of}` for the
            pacing date and `{terms_hint}` for a join hint on the line item terms.
        relies_on: Models that the query does not read, but whose data tests validate its input.
        joins_delivery_to_terms, sums_by_line_item: Whether the query joins or aggregates delivery
            rows by line item. For a large book, these models are computed via `Book.by_line_item`.
        columns: Output column names of a mart.
        lookups: Maps each source table used only as a lookup to the output columns it provides.
    """

    name: str
    query: str
    relies_on: tuple[str, ...] = ()
    joins_delivery_to_terms: bool = False
    sums_by_line_item: bool = False
    columns: tuple[str, ...] = ()
    lookups: Mapping[str, set[str]] = field(default_factory=dict)

    @property
    def reads(self) -> list[str]:
        placeholders = dict.fromkeys(re.findall(r"\{(\w+)\}", self.query))
        return [name for name in placeholders if name not in ("as_of", "terms_hint")]


INTERMEDIATE_MODELS = (
    Model(
        "int_parent_advertisers",
        """
        SELECT parent_advertiser_id, advertiser_name AS parent_advertiser_name
        FROM {advertisers}
        WHERE parent_advertiser_id = advertiser_id
        """,
    ),
    Model(
        "int_advertisers_with_parent",
        """
        SELECT account.*, brand.parent_advertiser_name
        FROM {advertisers} AS account
        LEFT JOIN {int_parent_advertisers} AS brand USING (parent_advertiser_id)
        """,
    ),
    Model(
        "int_delivery_daily_deduplicated",
        f"SELECT DISTINCT {', '.join(DELIVERY_COLUMNS)} FROM {{delivery_daily}}",
    ),
    # Add an inferred member for each line item ID that has delivery but no contract.
    Model(
        "int_line_items_normalized",
        f"""
        SELECT line_item_id, false AS is_unmapped, campaign_id, advertiser_id, parent_advertiser_id,
               pricing_model, rate, contracted_impressions, {DISCOUNT_RATE} AS discount_rate,
               flight_start, flight_end, bigint({FLIGHT_DAYS}) AS flight_days
        FROM {{line_items}} AS booked
        LEFT JOIN {{campaigns}} AS campaign USING (campaign_id)
        LEFT JOIN {{advertisers}} AS account USING (advertiser_id)
        UNION ALL
        SELECT line_item_id, true, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
        FROM (SELECT DISTINCT line_item_id FROM {{int_delivery_daily_deduplicated}}) AS delivered
        ANTI JOIN {{line_items}} AS booked USING (line_item_id)
        """,
        relies_on=("int_advertisers_with_parent",),
    ),
    # Join delivery to a single table holding all parent keys, hashed once per line item.
    Model(
        "int_delivery_daily_revenue",
        f"""
        SELECT * EXCEPT (fee_days, gross_micros, discount_micros)
        FROM (
            SELECT {", ".join(DELIVERY_COLUMNS)},
                   coalesce(terms.line_item_key, md5(line_item_id)) AS line_item_key,
                   campaign_id, campaign_key, advertiser_id, advertiser_key,
                   parent_advertiser_id, parent_advertiser_key,
                   {", ".join(REVENUE_COLUMNS)},
                   coalesce(terms.discount_rate, 0) AS discount_rate
            FROM {{int_delivery_daily_deduplicated}} AS delivery
            LEFT JOIN (
                SELECT {{terms_hint}} *, {", ".join(PRICE_COLUMNS)},
                       {entity_key("line_item")}, {entity_key("campaign")},
                       {entity_key("advertiser")}, {entity_key("parent_advertiser")}
                FROM {{int_line_items_normalized}}
                WHERE NOT is_unmapped
            ) AS terms USING (line_item_id)
        )
        """,
        joins_delivery_to_terms=True,
    ),
    # The full outer join restores the inferred members, so delivery is scanned only once.
    Model(
        "int_line_items_pacing",
        f"""
        SELECT line_item_id, campaign_id, advertiser_id, parent_advertiser_id,
               contracted_impressions, {{as_of}} AS pacing_as_of_date,
               coalesce(served, 0) AS delivered_impressions_to_date,
               {", ".join(pacing_columns("{as_of}"))}
        FROM (SELECT * FROM {{int_line_items_normalized}} WHERE NOT is_unmapped) AS terms
        FULL JOIN (
            SELECT line_item_id,
                   sum(impressions) FILTER (WHERE event_date_local <= {{as_of}}) AS served
            FROM {{int_delivery_daily_deduplicated}}
            GROUP BY line_item_id
        ) AS delivery USING (line_item_id)
        """,
        sums_by_line_item=True,
    ),
    # Adjustments stay at campaign-month grain: there is no rule to allocate them to line items.
    # The coalesce does not change any ID. It prevents a downstream aggregation by campaign from
    # reusing the join's shuffle, which would stop Spark from splitting skewed campaign partitions.
    Model(
        "int_billing_adjustments_attributed",
        """
        SELECT coalesce(adjustment.campaign_id, owner.campaign_id) AS campaign_id,
               billing_month, adjustment_usd, reason, advertiser_id, parent_advertiser_id
        FROM {billing_adjustments} AS adjustment
        LEFT JOIN (
            SELECT campaign_id, advertiser_id, parent_advertiser_id
            FROM {campaigns} AS campaign
            LEFT JOIN {advertisers} AS account USING (advertiser_id)
        ) AS owner ON owner.campaign_id = adjustment.campaign_id
        """,
        relies_on=("int_advertisers_with_parent",),
    ),
)


def _define_mart(
    name: str, source: str, *exprs: str, lookups: Mapping | None = None
) -> Model:
    return Model(
        name,
        f"SELECT {', '.join(exprs)} FROM {{{source}}}",
        columns=tuple(expr.rpartition(" ")[2] for expr in exprs),
        lookups=lookups or {},
    )


def _keys_then_ids(*entities: str) -> list[str]:
    return [
        expr for entity in entities for expr in (entity_key(entity), f"{entity}_id")
    ]


def _ids_then_keys(*entities: str) -> list[str]:
    return [
        expr for entity in entities for expr in (f"{entity}_id", entity_key(entity))
    ]


_VIA_ADVERTISERS = {"parent_advertiser_id", "parent_advertiser_key"}
_VIA_CAMPAIGNS = _VIA_ADVERTISERS | {"advertiser_id", "advertiser_key"}
_VIA_LINE_ITEMS = _VIA_CAMPAIGNS | {
    "campaign_id",
    "campaign_key",
    "revenue_basis",
    "gross_revenue_usd",
    "discount_rate",
    "discount_usd",
    "net_revenue_usd",
}
_PARENT_LOOKUPS = {"advertisers": _VIA_ADVERTISERS, "campaigns": _VIA_CAMPAIGNS}

LINE_ITEM_DIMENSION = (
    *_keys_then_ids("line_item", "campaign", "advertiser", "parent_advertiser"),
    "pricing_model",
    "rate",
    "contracted_impressions",
    "discount_rate",
    "flight_start",
    "flight_end",
    "flight_days",
    "is_unmapped",
)

MART_MODELS = (
    _define_mart(
        "dim_parent_advertisers",
        "int_parent_advertisers",
        *_keys_then_ids("parent_advertiser"),
        "parent_advertiser_name",
    ),
    _define_mart(
        "dim_advertisers",
        "int_advertisers_with_parent",
        *_keys_then_ids("advertiser", "parent_advertiser"),
        "advertiser_name",
        "parent_advertiser_name",
    ),
    _define_mart(
        "dim_campaigns",
        "campaigns",
        *_keys_then_ids("campaign", "advertiser"),
        "campaign_name",
        "market",
        "timezone",
        "start_date",
        "end_date",
    ),
    _define_mart(
        "dim_line_items",
        "int_line_items_normalized",
        *LINE_ITEM_DIMENSION,
        lookups=_PARENT_LOOKUPS,
    ),
    _define_mart(
        "fct_delivery_daily",
        "int_delivery_daily_revenue",
        f"{composite_key('line_item_id', 'event_date_local')} AS delivery_key",
        "line_item_id",
        "line_item_key",
        "event_date_local",
        "campaign_id",
        "campaign_key",
        "advertiser_id",
        "advertiser_key",
        "parent_advertiser_id",
        "parent_advertiser_key",
        "reporting_month",
        "impressions",
        "clicks",
        "media_cost_usd",
        "billing_month",
        "revenue_basis",
        "gross_revenue_usd",
        "discount_rate",
        "discount_usd",
        "net_revenue_usd",
        lookups={**_PARENT_LOOKUPS, "line_items": _VIA_LINE_ITEMS},
    ),
    _define_mart(
        "fct_line_items",
        "int_line_items_pacing",
        f"{composite_key('line_item_id', 'pacing_as_of_date')} AS line_item_pacing_key",
        *_ids_then_keys("line_item"),
        "pacing_as_of_date",
        *_ids_then_keys("campaign", "advertiser", "parent_advertiser"),
        "elapsed_days",
        "elapsed_share",
        "contracted_impressions",
        "expected_impressions_to_date",
        "delivered_impressions_to_date",
        "pacing_ratio",
        "shortfall_to_date_impressions",
        "shortfall_full_contract_impressions",
        "revenue_at_risk_usd",
        lookups=_PARENT_LOOKUPS,
    ),
    _define_mart(
        "fct_billing_adjustments",
        "int_billing_adjustments_attributed",
        composite_key("campaign_id", "billing_month", "adjustment_usd", "reason")
        + " AS billing_adjustment_key",
        *_ids_then_keys("campaign", "advertiser", "parent_advertiser"),
        "billing_month",
        "adjustment_usd",
        "reason",
        lookups=_PARENT_LOOKUPS,
    ),
)

MODELS = {model.name: model for model in (*INTERMEDIATE_MODELS, *MART_MODELS)}
INTERMEDIATES = tuple(model.name for model in INTERMEDIATE_MODELS)
MARTS = tuple(model.name for model in MART_MODELS)
ALL_MODELS = (*ENTITIES, *INTERMEDIATES, *MARTS)


def get_upstream_models(name: str) -> list[str]:
    """Return the dependencies that must be valid before this model is built. Sources have none."""
    return [*MODELS[name].reads, *MODELS[name].relies_on] if name in MODELS else []
