WITH {{reconciled}}, {{gap_series}},
medians AS (SELECT group_level, group_key, median(gap) AS median_pct FROM gap_series GROUP BY ALL HAVING count(*) >= 7),
spreads AS (
    SELECT group_level, group_key, median_pct, median(abs(gap - median_pct)) AS mad_pct
    FROM gap_series JOIN medians USING (group_level, group_key) GROUP BY ALL
)
SELECT group_level, group_key, report_date, gap AS requested_vs_server_pct, median_pct, mad_pct
FROM gap_series JOIN spreads USING (group_level, group_key)
WHERE abs(gap - median_pct) > 5 * mad_pct AND abs(gap - median_pct) > 1
