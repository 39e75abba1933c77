-- All rows of the studio feed with values in place of their cells, and the usable ones.
studio_parsed AS (
    WITH cell_texts AS (
        SELECT unnest([report_date, studio_id,
                       studio_requested, studio_loaded, studio_rendered, studio_clicks]) AS cell
        FROM studio_feed
    ),
    {{cell_values}}
    SELECT f.* REPLACE (
        d.day AS report_date,
        i.id AS studio_id,
        coalesce(requested.number, 0) AS studio_requested,
        coalesce(loaded.number, 0) AS studio_loaded,
        coalesce(rendered.number, 0) AS studio_rendered,
        coalesce(clicks.number, 0) AS studio_clicks
    )
    FROM studio_feed f
    LEFT JOIN cell_values d ON d.cell = f.report_date
    LEFT JOIN cell_values i ON i.cell = f.studio_id
    LEFT JOIN cell_values requested ON requested.cell = f.studio_requested
    LEFT JOIN cell_values loaded ON loaded.cell = f.studio_loaded
    LEFT JOIN cell_values rendered ON rendered.cell = f.studio_rendered
    LEFT JOIN cell_values clicks ON clicks.cell = f.studio_clicks
),
studio_rows AS (SELECT * FROM studio_parsed WHERE studio_id IS NOT NULL AND report_date IS NOT NULL)
