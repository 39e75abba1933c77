WITH {{mapping}}, {{feeds}},
on_time AS (SELECT *, report_date + INTERVAL 72 HOUR AS due_at FROM feed_rows WHERE received_at < due_at),
ran AS (
    SELECT server_id, report_date, due_at, count(DISTINCT creative_id) AS n_creatives, sum(lead) AS buyer_requested
    FROM (SELECT DISTINCT server_id, creative_id FROM mapping WHERE server_id IS NOT NULL)
    JOIN on_time ON feed = 'buyer' AND feed_id = creative_id GROUP BY ALL
)
SELECT * FROM ran
ANTI JOIN (SELECT feed_id AS server_id, report_date FROM on_time WHERE feed = 'server') USING (server_id, report_date)
WHERE due_at <= (SELECT max(received_at) FROM feed_parsed WHERE feed <> 'studio')
