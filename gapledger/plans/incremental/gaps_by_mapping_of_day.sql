WITH {{row_states}}, {{feeds}},
day_mappings AS (
    SELECT report_date, server_id, creative_id
    FROM (SELECT DISTINCT report_date FROM feed_rows) JOIN row_states ON coalesce(edited_at < report_date + 1, true)
    QUALIFY row_number() OVER (PARTITION BY report_date, row_ord ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
),
requested AS (
    SELECT server_id, report_date, count(DISTINCT creative_id) AS n, sum(buyer_requested) AS total
    FROM (SELECT DISTINCT * FROM day_mappings WHERE server_id IS NOT NULL)
    JOIN buyer_rows USING (creative_id, report_date) GROUP BY ALL
),
counted AS (
    SELECT server_id, report_date, sum(server_impressions) AS total
    FROM server_rows SEMI JOIN day_mappings USING (server_id, report_date) GROUP BY ALL
)
SELECT server_id, report_date, coalesce(n, 0) AS n_creatives,
    coalesce(requested.total, 0) AS buyer_requested, coalesce(counted.total, 0) AS server_impressions,
    (buyer_requested - server_impressions) / nullif(buyer_requested, 0) * 100 AS requested_vs_server_pct
FROM requested FULL JOIN counted USING (server_id, report_date)
