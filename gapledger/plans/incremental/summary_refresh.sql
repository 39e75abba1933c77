WITH old_summary AS (WITH {{reconciled}} SELECT * FROM group_totals),
new_summary AS (WITH {{edited_mapping}}, {{feeds}}, {{all_supplied}}, {{figures}} SELECT * FROM group_totals)
SELECT group_level, group_key,
    CASE
        WHEN o.group_key IS NULL THEN 'added'
        WHEN n.group_key IS NULL THEN 'removed'
        WHEN o.buyer_block <> n.buyer_block OR o.server_block <> n.server_block OR o.studio_block <> n.studio_block
            OR abs(n.buyer_requested - o.buyer_requested) > 1e-6
            OR abs(n.server_impressions - o.server_impressions) > 1e-6
            OR abs(n.studio_loaded - o.studio_loaded) > 1e-6 THEN 'changed'
        ELSE 'same'
    END AS change_kind,
    o.buyer_requested AS old_buyer_requested, n.buyer_requested AS new_buyer_requested,
    o.server_impressions AS old_server_impressions, n.server_impressions AS new_server_impressions,
    o.studio_loaded AS old_studio_loaded, n.studio_loaded AS new_studio_loaded,
    o.requested_vs_server_pct AS old_requested_vs_server_pct, n.requested_vs_server_pct AS new_requested_vs_server_pct
FROM old_summary o FULL JOIN new_summary n USING (group_level, group_key)
