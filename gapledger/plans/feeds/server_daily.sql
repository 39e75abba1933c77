WITH {{server_rows}}
SELECT server_id, report_date, count(*) AS n_rows, sum({{metrics}}),
    sum(server_impressions + server_invalid_impressions) AS server_total_impressions,
    sum(server_clicks + server_invalid_clicks) AS server_total_clicks
FROM server_rows GROUP BY ALL
