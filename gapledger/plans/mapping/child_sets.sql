WITH {{mapping}}
SELECT link_kind, parent_id, count(child_id) AS n_children, string_agg(child_id, ',' ORDER BY child_id) AS child_ids
FROM (
    SELECT 'server_studios', server_id, studio_id FROM mapping
    UNION SELECT 'server_creatives', server_id, creative_id FROM mapping
    UNION SELECT 'studio_creatives', studio_id, creative_id FROM mapping
) links (link_kind, parent_id, child_id)
WHERE parent_id IS NOT NULL GROUP BY ALL
