WITH {{reconciled}}, {{report}}, {{conflicts}}
SELECT group_level, 'Group_' || group_key AS output_name, count(*) AS n_rows,
    min(report_date) AS first_date, max(report_date) AS last_date
FROM report_rows GROUP BY ALL
UNION ALL SELECT 'run', 'Summary', count(*), NULL, NULL FROM report_groups
UNION ALL SELECT 'run', 'Mapping_Warnings', count(*), NULL, NULL FROM conflicts HAVING count(*) > 0
