WITH cell_texts AS (
    SELECT metric, cell FROM buyer_feed UNPIVOT INCLUDE NULLS (cell FOR metric IN ({{metrics}}))
    UNION ALL SELECT metric, cell FROM server_feed UNPIVOT INCLUDE NULLS (cell FOR metric IN ({{metrics}}))
    UNION ALL SELECT metric, cell FROM studio_feed UNPIVOT INCLUDE NULLS (cell FOR metric IN ({{metrics}}))
),
{{cell_values}},
counts AS (
    SELECT unnest([
        'buyer_requested', 'buyer_shown', 'buyer_clicks', 'buyer_raw_clicks', 'buyer_wins',
        'server_impressions', 'server_clicks', 'server_invalid_clicks', 'server_invalid_impressions',
        'studio_requested', 'studio_loaded', 'studio_rendered', 'studio_clicks'
    ]) AS metric
),
cells AS (
    SELECT metric, coalesce(is_blank, true) AS is_blank, number, is_number_without_commas
    FROM cell_texts LEFT JOIN cell_values USING (cell)
)
SELECT metric, split_part(metric, '_', 1) AS feed, count(is_blank) AS n_cells,
    count(*) FILTER (is_blank) AS n_blank,
    count(*) FILTER (NOT is_blank AND number IS NULL) AS n_unreadable,
    count(*) FILTER (number IS NULL AND is_number_without_commas) AS n_with_comma,
    count(*) FILTER (number < 0) AS n_negative,
    count(*) FILTER (number <> floor(number)) AS n_fractional,
    coalesce(sum(number), 0) AS total_count
FROM counts LEFT JOIN cells USING (metric) GROUP BY ALL
