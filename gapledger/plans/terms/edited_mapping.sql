-- The mapping after all edits.
{{row_states}},
mapping_rows AS (
    SELECT * FROM row_states
    QUALIFY row_number() OVER (PARTITION BY row_ord ORDER BY edited_at DESC NULLS LAST, edit_id DESC) = 1
),
{{grouped_mapping}}
