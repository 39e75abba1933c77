WITH {{feeds}},
raw_keys AS (
    SELECT 'buyer' AS feed, row_ord, report_date AS raw_date, creative_id AS raw_id FROM buyer_feed
    UNION ALL SELECT 'server', row_ord, report_date, server_id FROM server_feed
    UNION ALL SELECT 'studio', row_ord, report_date, studio_id FROM studio_feed
)
SELECT feed, row_ord,
    concat_ws('_', if(report_date IS NULL, 'undated', NULL), if(feed_id IS NULL, 'no_id', NULL)) AS reason,
    raw_date, raw_id, lead AS lead_count
FROM feed_parsed JOIN raw_keys USING (feed, row_ord)
WHERE feed_id IS NULL OR report_date IS NULL
