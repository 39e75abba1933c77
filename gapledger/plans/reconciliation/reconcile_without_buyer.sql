WITH {{mapping}}, {{feeds}},
supplied AS (SELECT false AS buyer, true AS server, true AS studio),
{{figures}}, {{report}}
SELECT group_level, group_key, row_pos, row_type, report_date, COLUMNS('^(?:server|studio)_.*') FROM report
