WITH {{reconciled}},
uses AS (
    SELECT creative_id, slice, group_level || ',' || group_key AS group_name
    FROM slice_creatives JOIN slices USING (slice) JOIN report_groups USING (group_level, group_key) WHERE buyer_block
),
counted AS (
    SELECT creative_id, count(slice) AS n_slices, count(DISTINCT group_name) AS n_groups
    FROM (SELECT DISTINCT creative_id FROM mapping WHERE creative_id IS NOT NULL) LEFT JOIN uses USING (creative_id)
    GROUP BY ALL
)
SELECT creative_id, if(n_slices = 0, 'left_out', 'counted_again') AS fault, n_slices, n_groups,
    coalesce(total, 0) AS buyer_requested, coalesce(total, 0) * (n_slices - 1) + 0 AS excess_requested
FROM counted
LEFT JOIN (SELECT creative_id, sum(buyer_requested) AS total FROM buyer_rows GROUP BY ALL) USING (creative_id)
WHERE n_slices <> 1
