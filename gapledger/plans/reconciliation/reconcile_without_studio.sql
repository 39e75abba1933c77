WITH {{mapping}}, {{feeds}},
supplied AS (SELECT true AS buyer, true AS server, false AS studio),
{{figures}}
SELECT group_level, group_key, server_present, buyer_block AS buyer_present,
    buyer_requested, buyer_shown, buyer_clicks, buyer_raw_clicks,
    server_impressions, server_invalid_impressions, server_total_impressions,
    server_clicks, server_invalid_clicks, server_total_clicks,
    COLUMNS('^(?:requested|shown|clicks|raw_clicks)_vs_server.*')
FROM group_totals
