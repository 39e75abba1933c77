WITH {{mapping}}
SELECT 'creative' AS child_level, creative_id AS child_id, row_ord, studio_id, server_id FROM mapping
WHERE creative_id IS NOT NULL QUALIFY row_ord = min(row_ord) OVER (PARTITION BY creative_id)
UNION ALL
SELECT 'studio', studio_id, row_ord, NULL, server_id FROM mapping
WHERE studio_id IS NOT NULL QUALIFY row_ord = min(row_ord) OVER (PARTITION BY studio_id)
