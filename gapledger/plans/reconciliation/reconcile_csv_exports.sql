WITH {{reconciled}}
SELECT group_level, group_key, server_id, {{metrics}}, COLUMNS('.*_pct') FROM group_totals WHERE has_days
