-- The server's corrections with values in place of their cells.
corrections AS (
    WITH cell_texts AS (
        SELECT unnest([report_date, server_id,
                       server_impressions, server_clicks, server_invalid_clicks, server_invalid_impressions]) AS cell
        FROM server_corrections
    ),
    {{cell_values}}
    SELECT f.* REPLACE (
        d.day AS report_date,
        i.id AS server_id,
        coalesce(impressions.number, 0) AS server_impressions,
        coalesce(clicks.number, 0) AS server_clicks,
        coalesce(invalid_clicks.number, 0) AS server_invalid_clicks,
        coalesce(invalid_impressions.number, 0) AS server_invalid_impressions
    )
    FROM server_corrections f
    LEFT JOIN cell_values d ON d.cell = f.report_date
    LEFT JOIN cell_values i ON i.cell = f.server_id
    LEFT JOIN cell_values impressions ON impressions.cell = f.server_impressions
    LEFT JOIN cell_values clicks ON clicks.cell = f.server_clicks
    LEFT JOIN cell_values invalid_clicks ON invalid_clicks.cell = f.server_invalid_clicks
    LEFT JOIN cell_values invalid_impressions ON invalid_impressions.cell = f.server_invalid_impressions
)
