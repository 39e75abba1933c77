WITH {{feeds}},
copy_sets AS (
    SELECT 'buyer' AS feed, min(row_ord) AS row_ord, count(*) AS n_copies FROM buyer_feed
    GROUP BY report_date, creative_id, buyer_requested, buyer_shown, buyer_clicks, buyer_raw_clicks, buyer_wins
    UNION ALL SELECT 'server', min(row_ord), count(*) FROM server_feed
    GROUP BY report_date, server_id, server_impressions, server_clicks,
        server_invalid_clicks, server_invalid_impressions
    UNION ALL SELECT 'studio', min(row_ord), count(*) FROM studio_feed
    GROUP BY report_date, studio_id, studio_requested, studio_loaded, studio_rendered, studio_clicks
)
SELECT feed, row_ord AS first_row_ord, feed_id, report_date, n_copies, lead * (n_copies - 1) AS excess_lead
FROM copy_sets JOIN feed_rows USING (feed, row_ord) WHERE n_copies > 1
