-- The mapping without its edits.
{{original_rows}},
mapping_rows AS (SELECT row_ord, creative_id, studio_id, server_id FROM original_rows),
{{grouped_mapping}}
