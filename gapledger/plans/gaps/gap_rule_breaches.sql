WITH {{reconciled}},
metric_values AS (
    SELECT group_level, group_key, report_date, metric, value
    FROM group_day_metrics UNPIVOT (value FOR metric IN ({{metrics}}))
),
compared AS (
    SELECT rule_id, group_level, group_key, report_date, abs((b.value - o.value) / b.value * 100) AS abs_gap,
        abs(b.value - o.value) * 100 > limit_pct * abs(b.value) AS breached
    FROM metric_values b JOIN metric_values o USING (group_level, group_key, report_date)
    JOIN gap_rules ON base_metric = b.metric AND other_metric = o.metric
    WHERE NOT isnan(limit_pct) AND b.value <> 0
)
SELECT rule_id, group_level, group_key, count(*) AS n_compared, count(*) FILTER (breached) AS n_breached,
    min(report_date) FILTER (breached) AS first_breach, max(report_date) FILTER (breached) AS last_breach,
    max(abs_gap) FILTER (breached) AS max_abs_gap_pct
FROM compared GROUP BY ALL HAVING n_breached > 0
