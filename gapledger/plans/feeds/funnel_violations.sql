WITH {{feeds}}
SELECT metric, feed_id, report_date, split_part(metric, '_', 1) AS feed,
    sum(value) AS metric_sum, sum(bound) AS bound_sum
FROM (
    SELECT 'buyer_shown', creative_id, report_date, buyer_shown, buyer_requested FROM buyer_rows
    UNION ALL SELECT 'buyer_clicks', creative_id, report_date, buyer_clicks, buyer_raw_clicks FROM buyer_rows
    UNION ALL SELECT 'server_clicks', server_id, report_date, server_clicks, server_impressions FROM server_rows
    UNION ALL SELECT 'studio_loaded', studio_id, report_date, studio_loaded, studio_requested FROM studio_rows
    UNION ALL SELECT 'studio_rendered', studio_id, report_date, studio_rendered, studio_loaded FROM studio_rows
) checks (metric, feed_id, report_date, value, bound)
GROUP BY ALL HAVING metric_sum - bound_sum > 1e-6
