-- The creatives with several parents of one kind, a blank being one.
conflicts AS (
    SELECT creative_id,
        count(DISTINCT studio_id) + CAST(bool_or(studio_id IS NULL) AS BIGINT) AS n_studio_ids,
        count(DISTINCT server_id) + CAST(bool_or(server_id IS NULL) AS BIGINT) AS n_server_ids
    FROM mapping WHERE creative_id IS NOT NULL
    GROUP BY ALL HAVING n_studio_ids > 1 OR n_server_ids > 1
)
