-- The rows of the mapping with IDs in place of their cells.
original_rows AS (
    WITH cell_texts AS (SELECT unnest([creative_id, studio_id, server_id]) AS cell FROM id_mapping),
    {{cell_values}}
    SELECT m.* REPLACE (c.id AS creative_id, t.id AS studio_id, v.id AS server_id)
    FROM id_mapping m
    LEFT JOIN cell_values c ON c.cell = m.creative_id
    LEFT JOIN cell_values t ON t.cell = m.studio_id
    LEFT JOIN cell_values v ON v.cell = m.server_id
)
