WITH {{reconciled}},
missed AS (
    SELECT group_level, group_key, 'buyer' AS feed, report_date FROM group_days WHERE buyer_block AND NOT buyer_reported
    UNION ALL
    SELECT group_level, group_key, 'server', report_date FROM group_days WHERE server_block AND NOT server_reported
    UNION ALL
    SELECT group_level, group_key, 'studio', report_date FROM group_days WHERE studio_block AND NOT studio_reported
),
starts AS (SELECT * FROM missed EXCEPT SELECT * REPLACE (report_date + 1 AS report_date) FROM missed)
SELECT group_level, group_key, feed, starts.report_date AS first_date, max(missed.report_date) AS last_date,
    count(*) AS n_days
FROM missed ASOF JOIN starts USING (group_level, group_key, feed, report_date) GROUP BY ALL
