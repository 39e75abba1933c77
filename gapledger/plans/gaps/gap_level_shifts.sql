WITH {{reconciled}}, {{gap_series}},
cuts AS (
    SELECT group_level, group_key, cut.report_date AS shift_date,
        count(*) FILTER (day.report_date < cut.report_date) AS n_before,
        count(*) FILTER (day.report_date >= cut.report_date) AS n_after,
        avg(day.gap) FILTER (day.report_date < cut.report_date) AS mean_before_pct,
        avg(day.gap) FILTER (day.report_date >= cut.report_date) AS mean_after_pct,
        n_before * var_pop(day.gap) FILTER (day.report_date < cut.report_date)
            + n_after * var_pop(day.gap) FILTER (day.report_date >= cut.report_date) AS cut_error,
        count(*) * var_pop(day.gap) AS uncut_error
    FROM gap_series cut JOIN gap_series day USING (group_level, group_key)
    GROUP BY group_level, group_key, cut.report_date
),
best AS (
    SELECT * FROM cuts WHERE n_before >= 5 AND n_after >= 5
    QUALIFY row_number() OVER (PARTITION BY group_level, group_key ORDER BY cut_error, shift_date) = 1
)
SELECT * EXCLUDE (cut_error, uncut_error) FROM best
WHERE abs(mean_after_pct - mean_before_pct) > 10 AND cut_error < uncut_error / 2
