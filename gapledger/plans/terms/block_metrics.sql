-- Select list: the 15 metrics from a row's sums, 0 without rows and null without the block.
CASE WHEN buyer_block THEN coalesce(COLUMNS('^buyer_(?:requested|shown|clicks|raw_clicks|wins)$'), 0) END,
CASE WHEN server_block THEN coalesce(COLUMNS('^server_(?:invalid_)?(?:impressions|clicks)$'), 0) END,
CASE WHEN server_block THEN coalesce(server_impressions + server_invalid_impressions, 0) END
    AS server_total_impressions,
CASE WHEN server_block THEN coalesce(server_clicks + server_invalid_clicks, 0) END AS server_total_clicks,
CASE WHEN studio_block THEN coalesce(COLUMNS('^studio_(?:requested|loaded|rendered|clicks)$'), 0) END
