-- The original rows and the edits that count, as one list of states. A deletion has no IDs.
{{original_rows}},
edits AS (
    WITH cell_texts AS (SELECT unnest([creative_id, studio_id, server_id]) AS cell FROM mapping_edits),
    {{cell_values}}
    SELECT m.* REPLACE (c.id AS creative_id, t.id AS studio_id, v.id AS server_id)
    FROM mapping_edits m
    LEFT JOIN cell_values c ON c.cell = m.creative_id
    LEFT JOIN cell_values t ON t.cell = m.studio_id
    LEFT JOIN cell_values v ON v.cell = m.server_id
    WHERE edit_kind IN ('set', 'delete')
),
row_states AS (
    SELECT row_ord, creative_id, studio_id, server_id FROM original_rows
    UNION ALL BY NAME
    SELECT row_ord, creative_id, studio_id, server_id, edited_at, edit_id FROM edits WHERE edit_kind = 'set'
    UNION ALL BY NAME
    SELECT row_ord, edited_at, edit_id FROM edits WHERE edit_kind = 'delete'
)
