WITH {{mapping}}, {{feeds}},
silent AS (SELECT DISTINCT feed, feed_id AS a FROM mapped ANTI JOIN feed_rows USING (feed, feed_id)),
unmapped AS (
    SELECT feed, feed_id AS b, sum(lead) AS lead_sum FROM feed_rows ANTI JOIN mapped USING (feed, feed_id) GROUP BY ALL
)
SELECT feed, a AS mapped_id, b AS feed_id,
    CASE
        WHEN translate(a, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
           = translate(b, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') THEN 'case'
        WHEN a = b || '.0' OR b = a || '.0' THEN 'decimal'
        WHEN list_bool_or([
            left(a, i) = left(b, i) AND (a[i + 2:] = b[i + 2:] OR a[i + 1:] = b[i + 2:] OR a[i + 2:] = b[i + 1:])
            FOR i IN range(length(a) + 1)
        ]) THEN 'one_edit'
    END AS match_kind,
    lead_sum
FROM silent JOIN unmapped USING (feed)
WHERE abs(length(a) - length(b)) <= 2 AND match_kind IS NOT NULL
