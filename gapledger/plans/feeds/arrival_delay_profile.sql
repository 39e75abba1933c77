WITH {{feeds}},
delays AS (
    SELECT feed, CAST(CAST(received_at AS DATE) - report_date AS INTEGER) AS delay_days,
        count(*) AS n_rows, sum(lead) AS lead_sum
    FROM feed_rows GROUP BY ALL
)
SELECT *,
    sum(n_rows) OVER (PARTITION BY feed ORDER BY delay_days) / sum(n_rows) OVER (PARTITION BY feed) AS arrived_share
FROM delays
