WITH {{mapping}}, {{all_supplied}}, {{hierarchy}}
SELECT group_level, group_key, row_number() OVER (ORDER BY group_key, group_level) AS group_pos,
    server_id, studio_ids, creative_ids, n_slices, coalesce(n_creatives, 0) AS n_creatives
FROM (
    SELECT group_level, group_key, server_id, string_agg(studio_id, ',' ORDER BY studio_id) AS studio_ids,
        count(*) AS n_slices
    FROM slices GROUP BY ALL
) LEFT JOIN group_labels USING (group_level, group_key)
