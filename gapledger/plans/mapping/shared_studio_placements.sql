WITH {{mapping}}, {{feeds}},
shared AS (
    SELECT studio_id, count(DISTINCT server_id) AS n_servers,
        string_agg(DISTINCT server_id, ',' ORDER BY server_id) AS server_ids, count(DISTINCT creative_id) AS n_creatives
    FROM mapping WHERE studio_id IS NOT NULL GROUP BY ALL HAVING n_servers > 1
),
requested AS (
    SELECT studio_id, sum(buyer_requested) AS total
    FROM (SELECT DISTINCT studio_id, creative_id FROM mapping) JOIN buyer_rows USING (creative_id) GROUP BY ALL
),
loaded AS (SELECT studio_id, sum(studio_loaded) AS total FROM studio_rows GROUP BY ALL)
SELECT shared.*, coalesce(requested.total, 0) AS buyer_requested, coalesce(loaded.total, 0) AS studio_loaded
FROM shared LEFT JOIN requested USING (studio_id) LEFT JOIN loaded USING (studio_id)
