WITH {{mapping}}, {{feeds}},
counted AS (
    SELECT server_id, report_date, sum(server_impressions) AS impressions
    FROM server_rows SEMI JOIN mapping USING (server_id) GROUP BY ALL
),
takers AS (
    SELECT server_id, report_date, creative_id, sum(buyer_requested) AS requested
    FROM (SELECT DISTINCT server_id, creative_id FROM mapping) JOIN buyer_rows USING (creative_id)
    GROUP BY ALL HAVING requested > 0
)
SELECT server_id, report_date, creative_id, requested AS buyer_requested,
    coalesce(impressions * requested / sum(requested) OVER (PARTITION BY server_id, report_date), impressions)
        AS allocated_impressions
FROM counted LEFT JOIN takers USING (server_id, report_date)
