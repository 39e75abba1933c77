WITH {{edited_mapping}}
SELECT row_ord, creative_id, studio_id, server_id, group_level, group_key, edit_id AS last_edit_id FROM mapping
