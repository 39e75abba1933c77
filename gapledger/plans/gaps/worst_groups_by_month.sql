WITH {{reconciled}},
months AS (
    SELECT CAST(date_trunc('month', report_date) AS DATE) AS month_start, group_level, group_key,
        sum(buyer_requested) AS requested, sum(server_impressions) AS counted, abs(requested - counted) AS disputed
    FROM group_days WHERE buyer_block AND server_block GROUP BY 1, 2, 3
)
SELECT {{with_rounded_gaps}} FROM (
    SELECT month_start,
        CAST(row_number() OVER (PARTITION BY month_start ORDER BY disputed DESC, group_key, group_level) AS INTEGER)
            AS rank_pos,
        group_level, group_key, requested AS buyer_requested, counted AS server_impressions, disputed,
        disputed / sum(disputed) OVER (PARTITION BY month_start) AS disputed_share,
        (requested - counted) / nullif(requested, 0) * 100 AS requested_vs_server_pct
    FROM months WHERE disputed > 0 QUALIFY rank_pos <= 20
)
