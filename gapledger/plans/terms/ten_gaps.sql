-- Select list: the ten gaps, unrounded.
(buyer_requested - server_impressions) / nullif(buyer_requested, 0) * 100 AS requested_vs_server_pct,
(buyer_shown - server_impressions) / nullif(buyer_shown, 0) * 100 AS shown_vs_server_pct,
(buyer_requested - server_total_impressions) / nullif(buyer_requested, 0) * 100 AS requested_vs_server_total_pct,
(buyer_shown - server_total_impressions) / nullif(buyer_shown, 0) * 100 AS shown_vs_server_total_pct,
(buyer_clicks - server_clicks) / nullif(buyer_clicks, 0) * 100 AS clicks_vs_server_pct,
(buyer_raw_clicks - server_total_clicks) / nullif(buyer_raw_clicks, 0) * 100 AS raw_clicks_vs_server_total_pct,
(buyer_requested - studio_loaded) / nullif(buyer_requested, 0) * 100 AS requested_vs_studio_pct,
(buyer_clicks - studio_clicks) / nullif(buyer_clicks, 0) * 100 AS clicks_vs_studio_pct,
(studio_loaded - server_impressions) / nullif(studio_loaded, 0) * 100 AS studio_loaded_vs_server_pct,
(studio_clicks - server_clicks) / nullif(studio_clicks, 0) * 100 AS studio_clicks_vs_server_pct
