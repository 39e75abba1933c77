WITH {{buyer_rows}}
SELECT creative_id, report_date, count(*) AS n_rows, sum({{metrics}}) FROM buyer_rows GROUP BY ALL
