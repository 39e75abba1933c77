WITH {{reconciled}},
uses AS (
    SELECT 'buyer' AS feed, creative_id AS feed_id
    FROM slice_creatives JOIN slices USING (slice) JOIN report_groups USING (group_level, group_key) WHERE buyer_block
    UNION ALL SELECT 'studio', studio_id FROM slices
    UNION ALL SELECT 'server', server_id FROM report_groups
),
use_counts AS (
    SELECT feed, feed_id, count(uses.feed_id) AS n
    FROM (SELECT DISTINCT feed, feed_id FROM mapped) LEFT JOIN uses USING (feed, feed_id) GROUP BY ALL
),
reported AS (
    SELECT 'buyer' AS feed, sum(buyer_requested) AS total FROM group_totals
    UNION ALL SELECT 'server', sum(server_impressions) FROM group_totals
    UNION ALL SELECT 'studio', sum(studio_loaded) FROM group_totals
)
SELECT feed, coalesce(sum(lead), 0) AS raw_sum,
    coalesce(sum(lead) FILTER (report_date IS NULL), 0) AS undated_sum,
    coalesce(sum(lead) FILTER (report_date IS NOT NULL AND feed_id IS NULL), 0) AS no_id_sum,
    coalesce(sum(lead) FILTER (report_date IS NOT NULL AND feed_id IS NOT NULL AND n IS NULL), 0) AS unmapped_sum,
    coalesce(sum(lead) FILTER (report_date IS NOT NULL AND n = 0), 0) AS left_out_sum,
    coalesce(sum(lead * (n - 1)) FILTER (report_date IS NOT NULL AND n > 1), 0) AS counted_again_sum,
    coalesce(max(total), 0) AS reported_sum
FROM reported LEFT JOIN feed_parsed USING (feed) LEFT JOIN use_counts USING (feed, feed_id)
GROUP BY feed
