-- The main gap on the group days that both buyer and server report.
gap_series AS (
    SELECT group_level, group_key, report_date, requested_vs_server_pct AS gap FROM group_days
    WHERE buyer_reported AND server_reported AND requested_vs_server_pct IS NOT NULL
)
