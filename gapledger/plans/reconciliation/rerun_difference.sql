WITH early_buyer AS (SELECT * FROM buyer_feed WHERE received_at < TIMESTAMP '2026-03-01'),
early_server AS (SELECT * FROM server_feed WHERE received_at < TIMESTAMP '2026-03-01'),
early_studio AS (SELECT * FROM studio_feed WHERE received_at < TIMESTAMP '2026-03-01'),
old_run AS (
    WITH buyer_feed AS (FROM early_buyer), server_feed AS (FROM early_server), studio_feed AS (FROM early_studio),
    {{reconciled}}
    SELECT * FROM group_days
),
new_run AS (WITH {{reconciled}} SELECT * FROM group_days)
SELECT group_level, group_key, report_date, if(o.n_slices IS NULL, 'added', 'changed') AS change_kind,
    o.buyer_requested AS old_buyer_requested, n.buyer_requested AS new_buyer_requested,
    o.server_impressions AS old_server_impressions, n.server_impressions AS new_server_impressions,
    o.studio_loaded AS old_studio_loaded, n.studio_loaded AS new_studio_loaded,
    o.requested_vs_server_pct AS old_requested_vs_server_pct, n.requested_vs_server_pct AS new_requested_vs_server_pct
FROM new_run n LEFT JOIN old_run o USING (group_level, group_key, report_date)
WHERE report_date < DATE '2026-03-01' AND (
    o.n_slices IS NULL
    OR abs(n.buyer_requested - o.buyer_requested) > 1e-6
    OR abs(n.server_impressions - o.server_impressions) > 1e-6
    OR abs(n.studio_loaded - o.studio_loaded) > 1e-6
)
