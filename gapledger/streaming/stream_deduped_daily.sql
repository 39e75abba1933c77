WITH {{buyer_rows}},
first_copies AS (
    SELECT min(row_ord) AS row_ord FROM buyer_feed
    GROUP BY report_date, creative_id, buyer_requested, buyer_shown, buyer_clicks, buyer_raw_clicks, buyer_wins
)
SELECT creative_id, report_date, count(*) AS n_rows, sum({{metrics}})
FROM buyer_rows SEMI JOIN first_copies USING (row_ord) GROUP BY ALL
