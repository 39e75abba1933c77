WITH {{server_rows}}, {{corrections}},
feed_days AS (SELECT server_id, report_date, sum({{metrics}}) FROM server_rows GROUP BY ALL),
latest AS (
    SELECT server_id, report_date, correction_id, count(DISTINCT correction_id) OVER same_day AS n_corrections,
        {{metrics}}
    FROM corrections WHERE server_id IS NOT NULL AND report_date IS NOT NULL
    WINDOW same_day AS (PARTITION BY server_id, report_date)
    QUALIFY row_number() OVER (same_day ORDER BY issued_at DESC, correction_id DESC) = 1
),
days AS (
    SELECT * FROM latest
    UNION ALL BY NAME SELECT *, 0 AS n_corrections FROM feed_days ANTI JOIN latest USING (server_id, report_date)
)
SELECT server_id, report_date,
    CASE WHEN n_corrections = 0 THEN 'feed' WHEN feed_impressions IS NULL THEN 'inserted' ELSE 'replaced' END AS origin,
    correction_id, n_corrections, feed_impressions, {{metrics}},
    server_impressions + server_invalid_impressions AS server_total_impressions,
    server_clicks + server_invalid_clicks AS server_total_clicks
FROM days
LEFT JOIN (SELECT server_id, report_date, server_impressions AS feed_impressions FROM feed_days)
    USING (server_id, report_date)
