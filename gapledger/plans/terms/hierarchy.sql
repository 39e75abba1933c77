-- The groups, their slices and the creatives of both, from `mapping` and `supplied`.
group_rows AS (
    SELECT 'server' AS group_level, server_id AS group_key, row_ord, creative_id, studio_id, server_id FROM mapping
    UNION ALL SELECT 'studio', studio_id, row_ord, creative_id, studio_id, server_id FROM mapping
    UNION ALL SELECT 'creative', creative_id, row_ord, creative_id, studio_id, server_id FROM mapping
),
group_creatives AS (SELECT DISTINCT group_level, group_key, creative_id FROM group_rows WHERE creative_id IS NOT NULL),
group_parents AS (
    SELECT group_level, group_key, server_id, CASE WHEN group_level <> 'server' THEN studio_id END AS own_studio_id
    FROM group_rows SEMI JOIN mapping USING (group_level, group_key)
    QUALIFY row_number() OVER (PARTITION BY group_level, group_key ORDER BY row_ord) = 1
),
server_studios AS (
    SELECT DISTINCT group_level, group_key, studio_id FROM mapping
    WHERE group_level = 'server' AND studio_id IS NOT NULL AND (SELECT studio FROM supplied)
),
slices AS (
    SELECT group_level, group_key, server_id, coalesce(s.studio_id, own_studio_id) AS studio_id,
        concat_ws(',', group_level, group_key, s.studio_id) AS slice, s.studio_id IS NOT NULL AS by_studio
    FROM group_parents LEFT JOIN server_studios s USING (group_level, group_key)
),
slice_creatives AS (
    SELECT slice, creative_id FROM slices JOIN mapping USING (studio_id) WHERE by_studio AND creative_id IS NOT NULL
    UNION
    SELECT slice, creative_id FROM slices JOIN group_creatives USING (group_level, group_key) WHERE NOT by_studio
),
report_groups AS (
    SELECT g.*,
        (SELECT buyer FROM supplied) AND c.group_key IS NOT NULL AS buyer_block,
        (SELECT server FROM supplied) AND server_id IS NOT NULL AS server_block,
        (SELECT studio FROM supplied) AND s.group_key IS NOT NULL AS studio_block
    FROM group_parents g
    LEFT JOIN (SELECT DISTINCT group_level, group_key FROM group_creatives) c USING (group_level, group_key)
    LEFT JOIN (SELECT DISTINCT group_level, group_key FROM slices WHERE studio_id IS NOT NULL) s
        USING (group_level, group_key)
),
group_labels AS (
    SELECT group_level, group_key, string_agg(creative_id, ',' ORDER BY creative_id) AS creative_ids,
        count(*) AS n_creatives
    FROM group_creatives GROUP BY ALL
)
