WITH {{reconciled}}
SELECT group_level, group_key, row_number() OVER (ORDER BY group_key, group_level) AS group_pos,
    server_present, studio_block AS studio_present, buyer_block AS buyer_present,
    buyer_requested, buyer_shown, buyer_clicks, buyer_raw_clicks,
    server_impressions, server_invalid_impressions, server_total_impressions,
    server_clicks, server_invalid_clicks, server_total_clicks,
    studio_loaded, studio_rendered, studio_clicks,
    COLUMNS('^(?:requested|shown|clicks|raw_clicks)_vs_.*')
FROM group_totals
