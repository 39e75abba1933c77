WITH {{reconciled}},
breached AS (
    SELECT *, lag(report_date) OVER (PARTITION BY group_level, group_key ORDER BY report_date) AS day_before
    FROM group_days
    WHERE requested_vs_server_pct IS NOT NULL AND abs(buyer_requested - server_impressions) * 10 > abs(buyer_requested)
),
started AS (
    SELECT *, max(report_date) FILTER (day_before IS DISTINCT FROM report_date - 1)
        OVER (PARTITION BY group_level, group_key ORDER BY report_date) AS first_date
    FROM breached
),
streaks AS (
    SELECT group_level, group_key, first_date, max(report_date) AS last_date, count(*) AS n_days,
        sum(buyer_requested) AS buyer_requested, sum(server_impressions) AS server_impressions
    FROM started GROUP BY ALL
)
SELECT *, (buyer_requested - server_impressions) / nullif(buyer_requested, 0) * 100 AS requested_vs_server_pct
FROM streaks WHERE n_days >= 3
