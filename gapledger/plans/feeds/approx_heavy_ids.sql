WITH {{feeds}},
weights AS (
    SELECT feed, CAST(date_trunc('month', report_date) AS DATE) AS month_start, feed_id, sum(lead) AS approx_weight
    FROM feed_rows WHERE lead > 0 GROUP BY ALL
)
SELECT *, sum(approx_weight) OVER (PARTITION BY feed, month_start) AS month_weight
FROM weights QUALIFY approx_weight * 1000 >= month_weight
