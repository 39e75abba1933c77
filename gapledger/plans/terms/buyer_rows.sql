-- All rows of the buyer feed with values in place of their cells, and the usable ones.
buyer_parsed AS (
    WITH cell_texts AS (
        SELECT unnest([report_date, creative_id,
                       buyer_requested, buyer_shown, buyer_clicks, buyer_raw_clicks, buyer_wins]) AS cell
        FROM buyer_feed
    ),
    {{cell_values}}
    SELECT f.* REPLACE (
        d.day AS report_date,
        i.id AS creative_id,
        coalesce(requested.number, 0) AS buyer_requested,
        coalesce(shown.number, 0) AS buyer_shown,
        coalesce(clicks.number, 0) AS buyer_clicks,
        coalesce(raw_clicks.number, 0) AS buyer_raw_clicks,
        coalesce(wins.number, 0) AS buyer_wins
    )
    FROM buyer_feed f
    LEFT JOIN cell_values d ON d.cell = f.report_date
    LEFT JOIN cell_values i ON i.cell = f.creative_id
    LEFT JOIN cell_values requested ON requested.cell = f.buyer_requested
    LEFT JOIN cell_values shown ON shown.cell = f.buyer_shown
    LEFT JOIN cell_values clicks ON clicks.cell = f.buyer_clicks
    LEFT JOIN cell_values raw_clicks ON raw_clicks.cell = f.buyer_raw_clicks
    LEFT JOIN cell_values wins ON wins.cell = f.buyer_wins
),
buyer_rows AS (SELECT * FROM buyer_parsed WHERE creative_id IS NOT NULL AND report_date IS NOT NULL)
