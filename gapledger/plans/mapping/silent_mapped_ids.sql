WITH {{mapping}}, {{feeds}},
active_rows AS (SELECT row_ord FROM mapped SEMI JOIN feed_rows USING (feed, feed_id)),
undated AS (SELECT feed, feed_id, count(*) AS n FROM feed_parsed WHERE report_date IS NULL GROUP BY ALL)
SELECT feed, feed_id, min(row_ord) AS first_row_ord, count(*) AS n_mapping_rows, coalesce(max(n), 0) AS n_undated_rows,
    bool_or(row_ord IN (SELECT row_ord FROM active_rows)) AS partner_active
FROM mapped ANTI JOIN feed_rows USING (feed, feed_id) LEFT JOIN undated USING (feed, feed_id)
GROUP BY feed, feed_id
