WITH {{reconciled}}
SELECT group_level, group_key, sum(buyer_requested - server_impressions) AS difference,
    coalesce(sum(buyer_requested) FILTER (NOT server_reported), 0) AS server_missing,
    0 - coalesce(sum(server_impressions) FILTER (NOT buyer_reported), 0) AS buyer_missing,
    coalesce(sum(buyer_requested - buyer_shown) FILTER (buyer_reported AND server_reported), 0) AS not_shown,
    coalesce(sum(server_invalid_impressions) FILTER (buyer_reported AND server_reported), 0) AS invalid_traffic,
    coalesce(sum(buyer_shown - server_total_impressions) FILTER (buyer_reported AND server_reported), 0) AS unexplained
FROM group_days WHERE buyer_block AND server_block GROUP BY ALL
