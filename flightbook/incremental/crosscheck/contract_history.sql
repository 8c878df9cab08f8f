WITH records AS (
    SELECT *, struct_pack(campaign_id, pricing_model, rate, contracted_impressions, discount_pct,
                          flight_start, flight_end) AS terms
    FROM (FROM line_items UNION BY NAME FROM line_item_updates)
),
changes AS (
    SELECT *, lag(terms) OVER arrival AS earlier
    FROM records
    WINDOW arrival AS (PARTITION BY line_item_id ORDER BY received_at NULLS FIRST, update_id)
    QUALIFY terms IS DISTINCT FROM earlier
)
SELECT line_item_id, row_number() OVER arrival AS version,
       received_at AS valid_from, lead(received_at) OVER arrival AS valid_to, update_id,
       CASE WHEN version > 1 THEN concat_ws(',',
           if(campaign_id IS DISTINCT FROM earlier.campaign_id, 'campaign_id', NULL),
           if(pricing_model IS DISTINCT FROM earlier.pricing_model, 'pricing_model', NULL),
           if(rate IS DISTINCT FROM earlier.rate, 'rate', NULL),
           if(contracted_impressions IS DISTINCT FROM earlier.contracted_impressions,
              'contracted_impressions', NULL),
           if(discount_pct IS DISTINCT FROM earlier.discount_pct, 'discount_pct', NULL),
           if(flight_start IS DISTINCT FROM earlier.flight_start, 'flight_start', NULL),
           if(flight_end IS DISTINCT FROM earlier.flight_end, 'flight_end', NULL)
       ) END AS changed,
       terms.*
FROM changes
WINDOW arrival AS (PARTITION BY line_item_id ORDER BY received_at NULLS FIRST, update_id)
