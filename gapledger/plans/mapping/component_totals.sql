WITH {{mapping}}, {{feeds}}, {{components}},
id_totals AS (
    SELECT component_id, feed, feed_id, coalesce(sum(lead), 0) AS total
    FROM components LEFT JOIN feed_rows USING (feed, feed_id) GROUP BY ALL
),
totals AS (
    SELECT component_id,
        count(*) FILTER (feed = 'buyer') AS n_creatives,
        count(*) FILTER (feed = 'studio') AS n_studios,
        count(*) FILTER (feed = 'server') AS n_servers,
        sum(total) FILTER (feed = 'buyer') AS buyer_requested,
        sum(total) FILTER (feed = 'server') AS server_impressions,
        sum(total) FILTER (feed = 'studio') AS studio_loaded
    FROM id_totals GROUP BY ALL
)
SELECT {{with_rounded_gaps}} FROM (
    SELECT *,
        (buyer_requested - server_impressions) / nullif(buyer_requested, 0) * 100 AS requested_vs_server_pct,
        (buyer_requested - studio_loaded) / nullif(buyer_requested, 0) * 100 AS requested_vs_studio_pct,
        (studio_loaded - server_impressions) / nullif(studio_loaded, 0) * 100 AS studio_loaded_vs_server_pct
    FROM totals
)
