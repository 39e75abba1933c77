WITH {{server_rows}}, {{tracker_rows}},
other_days AS (
    SELECT tracker, server_id, report_date, sum(impressions) AS impressions, sum(clicks) AS clicks
    FROM tracker_rows GROUP BY ALL
),
main_days AS (
    SELECT tracker, server_id, report_date, sum(server_impressions) AS impressions, sum(server_clicks) AS clicks
    FROM server_rows JOIN (SELECT DISTINCT tracker, server_id FROM tracker_rows) USING (server_id) GROUP BY ALL
)
SELECT {{with_rounded_gaps}} FROM (
    SELECT tracker, server_id, count(o.clicks + m.clicks) AS n_both,
        count(*) FILTER (m.clicks IS NULL) AS n_tracker_only, count(*) FILTER (o.clicks IS NULL) AS n_server_only,
        coalesce(sum(m.impressions) FILTER (o.clicks IS NOT NULL), 0) AS server_impressions,
        coalesce(sum(o.impressions) FILTER (m.clicks IS NOT NULL), 0) AS tracker_impressions,
        coalesce(sum(m.clicks) FILTER (o.clicks IS NOT NULL), 0) AS server_clicks,
        coalesce(sum(o.clicks) FILTER (m.clicks IS NOT NULL), 0) AS tracker_clicks,
        (server_impressions - tracker_impressions) / nullif(server_impressions, 0) * 100 AS impression_gap_pct,
        (server_clicks - tracker_clicks) / nullif(server_clicks, 0) * 100 AS click_gap_pct
    FROM other_days o FULL JOIN main_days m USING (tracker, server_id, report_date)
    GROUP BY tracker, server_id
)
