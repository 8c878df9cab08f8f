"""Table and column descriptions stored with the published tables."""

TABLE_DESCRIPTIONS = {
    "advertisers": "Advertiser accounts as the source has them.",
    "campaigns": "Campaigns as the source has them.",
    "line_items": "Bookings and their contract terms as the source has them.",
    "delivery_daily": "Daily delivery as reported, repeats included.",
    "billing_adjustments": "Credits and charges as the source has them.",
    "int_parent_advertisers": "The accounts that are their own parent: the brands.",
    "int_advertisers_with_parent": "Accounts with the name of their brand.",
    "int_delivery_daily_deduplicated": "Delivery without exact repeats. Conflicting rows stay.",
    "int_line_items_normalized": "Contract terms in one unit, plus ids that only delivered.",
    "int_delivery_daily_revenue": "Delivery attributed up to the brand and priced.",
    "int_line_items_pacing": "Delivery against each contract at the as-of date.",
    "int_billing_adjustments_attributed": "Adjustments with their advertiser and brand.",
    "dim_parent_advertisers": "One row per brand: an account that is its own parent.",
    "dim_advertisers": "One row per advertiser account, with its brand.",
    "dim_campaigns": "One row per campaign.",
    "dim_line_items": "One row per booking, and per id that delivered without a contract.",
    "fct_delivery_daily": "One row per distinct delivery row, with the revenue that it earned.",
    "fct_line_items": "One row per line item: its pacing and revenue at risk at the as-of date.",
    "fct_billing_adjustments": "One row per credit or charge, at campaign and month.",
    "applied_reports": "The latest delivery report of each line item and day since the last build.",
    "applied_updates": "The latest contract record of each line item since the last build.",
}

# A column name has the same meaning in every mart that uses it.
COLUMN_DESCRIPTIONS = {
    "parent_advertiser_key": "Surrogate key of the brand: the MD5 of parent_advertiser_id.",
    "parent_advertiser_id": "Id of the account that the advertiser rolls up to.",
    "parent_advertiser_name": "Name of the brand as typed; null if the parent is not a brand.",
    "advertiser_key": "Surrogate key of the advertiser: the MD5 of advertiser_id.",
    "advertiser_id": "Id of the advertiser account; null where no campaign leads to one.",
    "advertiser_name": "Name of the account as typed, with its case and blanks.",
    "campaign_key": "Surrogate key of the campaign: the MD5 of campaign_id.",
    "campaign_id": "Id of the campaign; null for a booking that was never assigned to one.",
    "campaign_name": "Name of the campaign. Several campaigns may share it.",
    "market": "Sales market of the campaign, meant to be US, EMEA or APAC.",
    "timezone": "IANA time zone in which the campaign's delivery dates are counted.",
    "start_date": "First day of the campaign.",
    "end_date": "Last day of the campaign.",
    "line_item_key": "Surrogate key of the line item: the MD5 of line_item_id.",
    "line_item_id": "Id of the booking.",
    "pricing_model": "CPM (paid per thousand impressions) or FLAT_FEE (paid per calendar month).",
    "rate": "US dollars per thousand impressions for CPM, per month for FLAT_FEE.",
    "contracted_impressions": "Volume promised over the whole flight; null without a commitment.",
    "discount_rate": "Discount as a fraction of gross revenue. Null and 0 both mean none.",
    "flight_start": "First day of the flight.",
    "flight_end": "Last day of the flight.",
    "flight_days": "Length of the flight, counting both its first and its last day.",
    "is_unmapped": "True for an inferred member: an id that delivered but has no contract record.",
    "delivery_key": "MD5 of line item id and date. Conflicting rows of one day share it.",
    "event_date_local": "Day of delivery in the campaign's time zone.",
    "reporting_month": "Month of delivery, YYYY-MM. Revenue is recognised in this month.",
    "impressions": "Impressions served. Corrections are negative.",
    "clicks": "Clicks as reported, even where they exceed the impressions.",
    "media_cost_usd": "What the delivery cost, in US dollars. It is not revenue.",
    "billing_month": "Month in which the source booked the row, as written there.",
    "revenue_basis": "CPM_DELIVERED if earned by impressions, FLAT_FEE_ALLOCATED if a fee's share.",
    "gross_revenue_usd": "Revenue before discount; null without usable terms.",
    "discount_usd": "Gross revenue times the discount rate.",
    "net_revenue_usd": "Gross revenue less the discount, before billing adjustments.",
    "line_item_pacing_key": "MD5 of line item id and as-of date.",
    "pacing_as_of_date": "The day at whose end pacing was measured.",
    "elapsed_days": "Flight days up to and including the as-of date.",
    "elapsed_share": "Part of the flight that has elapsed, from 0 to 1.",
    "expected_impressions_to_date": "Contracted volume times the elapsed share.",
    "delivered_impressions_to_date": "Impressions served up to the as-of date, net of corrections.",
    "pacing_ratio": "Delivered over expected impressions. Below 1 is behind.",
    "shortfall_to_date_impressions": "Impressions by which delivery trails the expectation.",
    "shortfall_full_contract_impressions": "Impressions still owed on the whole contract.",
    "revenue_at_risk_usd": "Net revenue lost if the impressions still owed are never served.",
    "billing_adjustment_key": "MD5 of campaign, month, amount and reason; null without a reason.",
    "adjustment_usd": "Signed amount added to revenue. Credits are negative.",
    "reason": "Why the adjustment was made, as free text.",
    "meta_refreshed_at": "When the table was built. All its rows have the same value.",
}
