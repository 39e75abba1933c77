WITH {{reconciled}}
SELECT group_level, group_key, report_date, buyer_requested, server_impressions, studio_loaded,
    requested_vs_server_pct, requested_vs_studio_pct, studio_loaded_vs_server_pct
FROM group_days
