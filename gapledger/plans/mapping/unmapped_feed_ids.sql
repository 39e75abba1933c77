WITH {{mapping}}, {{feeds}}
SELECT feed, feed_id, count(*) AS n_rows, count(DISTINCT report_date) AS n_days,
    min(report_date) AS first_date, max(report_date) AS last_date, sum(lead) AS lead_sum
FROM feed_rows ANTI JOIN mapped USING (feed, feed_id) GROUP BY ALL
