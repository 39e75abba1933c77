WITH {{reconciled}}
SELECT group_level, group_key, report_date, n_slices, {{metrics}}, COLUMNS('.*_pct') FROM group_days
