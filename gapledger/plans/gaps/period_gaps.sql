WITH {{reconciled}},
period_days AS (
    SELECT 'week' AS period_kind, CAST(date_trunc('week', report_date) AS DATE) AS period_start, * FROM group_days
    UNION ALL SELECT 'month', CAST(date_trunc('month', report_date) AS DATE), * FROM group_days
),
periods AS (
    SELECT group_level, group_key, period_kind, period_start, count(*) AS n_days, sum({{metrics}})
    FROM period_days GROUP BY ALL
)
SELECT {{with_rounded_gaps}} FROM (SELECT *, {{ten_gaps}} FROM periods)
