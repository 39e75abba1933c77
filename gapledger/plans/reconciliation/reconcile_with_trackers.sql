WITH {{reconciled}}, {{tracker_rows}},
counted AS (
    SELECT tracker, server_id, sum(impressions) AS server_impressions, sum(clicks) AS server_clicks,
        sum(impressions) AS server_total_impressions, sum(clicks) AS server_total_clicks
    FROM tracker_rows GROUP BY ALL
),
own AS (SELECT group_level, group_key, server_id, COLUMNS('^(?:buyer|studio)_.*') FROM group_total_metrics)
SELECT {{with_rounded_gaps}} FROM (
    SELECT tracker, group_level, group_key, buyer_requested, buyer_shown, buyer_clicks, buyer_raw_clicks,
        server_impressions, server_clicks, studio_loaded, studio_clicks, {{ten_gaps}}
    FROM own JOIN counted USING (server_id)
)
