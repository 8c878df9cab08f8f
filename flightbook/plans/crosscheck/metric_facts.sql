-- uses: labelled_facts
SELECT * EXCLUDE (brand, advertiser, campaign, market, pricing_model),
       coalesce(COLUMNS(['brand', 'advertiser', 'campaign', 'market']),
           'UNATTRIBUTED (line item has no campaign)'),
       coalesce(pricing_model, 'UNMAPPED (line item not in the source extract)') AS pricing_model
FROM labelled_facts
