-- The `mapping_rows` that have an ID, with the group that each names; and each of them once per ID.
mapping AS (
    SELECT *,
        CASE WHEN server_id IS NOT NULL THEN 'server' WHEN studio_id IS NOT NULL THEN 'studio' ELSE 'creative' END
            AS group_level,
        coalesce(server_id, studio_id, creative_id) AS group_key
    FROM mapping_rows
    WHERE coalesce(server_id, studio_id, creative_id) IS NOT NULL
),
mapped AS (
    SELECT 'buyer' AS feed, creative_id AS feed_id, row_ord FROM mapping WHERE creative_id IS NOT NULL
    UNION ALL SELECT 'studio', studio_id, row_ord FROM mapping WHERE studio_id IS NOT NULL
    UNION ALL SELECT 'server', server_id, row_ord FROM mapping WHERE server_id IS NOT NULL
)
