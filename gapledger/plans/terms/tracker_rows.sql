-- The usable rows of the third-party ad servers.
tracker_rows AS (
    SELECT tracker, CAST(TRY_CAST(server_id AS HUGEINT) AS VARCHAR) AS server_id,
        CAST(counted_at AS DATE) AS report_date,
        CAST(coalesce(server_impressions, 0) AS DOUBLE) AS impressions,
        CAST(coalesce(server_clicks, 0) AS DOUBLE) AS clicks
    FROM tracker_feed t
    WHERE counted_at IS NOT NULL AND isfinite(t.server_id) AND t.server_id = floor(t.server_id)
)
