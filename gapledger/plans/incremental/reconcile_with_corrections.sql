WITH restated AS ({{server_corrections_upsert}})
SELECT * EXCLUDE (group_pos) FROM (
    WITH server_feed AS (
        SELECT CAST(COLUMNS('^(?:report_date|server_id|server_(?:invalid_)?(?:impressions|clicks))$') AS VARCHAR),
            0 AS row_ord, CAST(NULL AS TIMESTAMP) AS received_at
        FROM restated
    )
    SELECT * FROM ({{reconcile_summary}})
)
