WITH {{reconciled}},
placements AS (
    SELECT group_level, group_key, studio_id,
        sum(COLUMNS(['buyer_requested', 'buyer_clicks', 'studio_loaded', 'studio_clicks']))
    FROM slice_days WHERE buyer_block AND studio_block AND (buyer_reported OR studio_reported) GROUP BY ALL
)
SELECT {{with_rounded_gaps}} FROM (
    SELECT *, abs(buyer_requested - studio_loaded) AS disputed,
        disputed / nullif(sum(disputed) OVER (PARTITION BY group_level, group_key), 0) AS disputed_share,
        (buyer_requested - studio_loaded) / nullif(buyer_requested, 0) * 100 AS requested_vs_studio_pct,
        (buyer_clicks - studio_clicks) / nullif(buyer_clicks, 0) * 100 AS clicks_vs_studio_pct
    FROM placements
)
