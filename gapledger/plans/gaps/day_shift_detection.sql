WITH {{reconciled}},
days AS (
    SELECT * FROM group_days WHERE buyer_block AND server_block
    QUALIFY count(*) FILTER (buyer_reported) OVER (PARTITION BY group_level, group_key) >= 7
        AND count(*) FILTER (server_reported) OVER (PARTITION BY group_level, group_key) >= 7
),
shifted AS (SELECT *, unnest([-2, -1, 0, 1, 2]) AS shift FROM days),
differences AS (
    SELECT group_level, group_key, shift, day, abs(sum(amount)) AS difference
    FROM (
        SELECT group_level, group_key, shift, report_date AS day, buyer_requested AS amount FROM shifted
        UNION ALL SELECT group_level, group_key, shift, report_date - shift, -server_impressions FROM shifted
    ) GROUP BY ALL
),
mismatches AS (SELECT group_level, group_key, shift, sum(difference) AS mismatch FROM differences GROUP BY ALL)
SELECT group_level, group_key, first(shift ORDER BY mismatch, abs(shift), shift) AS best_shift,
    max(mismatch) FILTER (shift = 0) AS mismatch_unshifted, min(mismatch) AS mismatch_best
FROM mismatches GROUP BY ALL
