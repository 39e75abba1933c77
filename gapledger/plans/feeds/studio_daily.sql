WITH {{studio_rows}}
SELECT studio_id, report_date, count(*) AS n_rows, sum({{metrics}}) FROM studio_rows GROUP BY ALL
