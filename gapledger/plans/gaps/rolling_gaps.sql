WITH {{reconciled}},
days AS (SELECT * FROM group_days WHERE buyer_block AND server_block)
SELECT group_level, group_key, d.report_date,
    count(*) FILTER (e.report_date > d.report_date - 7) AS n_days_7d,
    sum(e.buyer_requested) FILTER (e.report_date > d.report_date - 7) AS requested_7d,
    sum(e.server_impressions) FILTER (e.report_date > d.report_date - 7) AS server_7d,
    (requested_7d - server_7d) / nullif(requested_7d, 0) * 100 AS gap_7d_pct,
    sum(e.buyer_requested) AS requested_to_date,
    sum(e.server_impressions) AS server_to_date,
    (requested_to_date - server_to_date) / nullif(requested_to_date, 0) * 100 AS gap_to_date_pct
FROM days d JOIN days e USING (group_level, group_key)
WHERE e.report_date <= d.report_date
GROUP BY group_level, group_key, d.report_date
