-- Each mapped ID with the lowest row that can be reached from it.
components AS (
    WITH RECURSIVE neighbours AS (
        SELECT DISTINCT a.feed, a.feed_id, b.feed AS next_feed, b.feed_id AS next_id
        FROM mapped a JOIN mapped b USING (row_ord)
    ),
    reached AS (
        SELECT feed, feed_id, min(row_ord) AS row_ord FROM mapped GROUP BY ALL
        UNION
        SELECT next_feed, next_id, row_ord FROM reached JOIN neighbours USING (feed, feed_id)
    )
    SELECT feed, feed_id, min(row_ord) AS component_id FROM reached GROUP BY ALL
)
