WITH {{buyer_rows}}
SELECT creative_id, report_date, count(*) AS n_rows, sum({{metrics}}),
    count(DISTINCT date_trunc('month', received_at)) AS n_loads, max(received_at) AS last_received_at
FROM buyer_rows GROUP BY ALL
