WITH {{mapping}}, {{feeds}},
pairs (base_feed, other_feed) AS (VALUES ('buyer', 'server'), ('buyer', 'studio'), ('studio', 'server')),
linked AS (
    SELECT DISTINCT base_feed, other_feed, a.feed, a.feed_id
    FROM mapped a JOIN mapped b USING (row_ord)
    JOIN pairs ON list_sort([a.feed, b.feed]) = list_sort([base_feed, other_feed])
)
SELECT base_feed, other_feed, report_date,
    count(DISTINCT feed_id) FILTER (feed = base_feed) AS n_base_ids,
    count(DISTINCT feed_id) FILTER (feed = other_feed) AS n_other_ids,
    coalesce(sum(lead) FILTER (feed = base_feed), 0) AS base_sum,
    coalesce(sum(lead) FILTER (feed = other_feed), 0) AS other_sum,
    (base_sum - other_sum) / nullif(base_sum, 0) * 100 AS gap_pct
FROM linked JOIN feed_rows USING (feed, feed_id)
GROUP BY base_feed, other_feed, report_date
