-- The three feeds, each on its own and together by their lead metric.
{{buyer_rows}},
{{server_rows}},
{{studio_rows}},
feed_parsed AS (
    SELECT 'buyer' AS feed, row_ord, creative_id AS feed_id, report_date, buyer_requested AS lead, received_at
    FROM buyer_parsed
    UNION ALL SELECT 'server', row_ord, server_id, report_date, server_impressions, received_at FROM server_parsed
    UNION ALL SELECT 'studio', row_ord, studio_id, report_date, studio_loaded, received_at FROM studio_parsed
),
feed_rows AS (SELECT * FROM feed_parsed WHERE feed_id IS NOT NULL AND report_date IS NOT NULL)
