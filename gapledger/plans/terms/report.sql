-- The listed slice days and the total rows, numbered within their group.
listed_days AS (SELECT * FROM slice_days EXCEPT SELECT * FROM slice_days WHERE coalesce({{metrics}}, 0) = 0),
report_rows AS (
    SELECT group_level, group_key, 'detail' AS row_type, report_date,
        CASE WHEN buyer_block THEN creative_ids END AS creative_ids, server_id, studio_id, {{metrics}}, {{ten_gaps}}
    FROM listed_days
    LEFT JOIN (
        SELECT slice, string_agg(creative_id, ',' ORDER BY creative_id) AS creative_ids
        FROM slice_creatives GROUP BY ALL
    ) USING (slice)
    UNION ALL
    SELECT group_level, group_key, 'total', NULL,
        CASE WHEN buyer_block THEN creative_ids END, server_id, own_studio_id, {{metrics}}, COLUMNS('.*_pct')
    FROM group_totals LEFT JOIN group_labels USING (group_level, group_key)
    WHERE has_days
),
report AS (
    SELECT group_level, group_key,
        row_number() OVER (PARTITION BY group_level, group_key ORDER BY row_type, studio_id, report_date) AS row_pos,
        * EXCLUDE (group_level, group_key)
    FROM report_rows
)
