WITH {{buyer_rows}}
SELECT row_ord, creative_id, report_date, {{metrics}}, received_at FROM buyer_rows
