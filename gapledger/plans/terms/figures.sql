-- Slice days, group days and group totals. Each level takes its server figures straight from the feed.
{{hierarchy}},
slice_buyer AS (
    SELECT group_level, group_key, slice, report_date, sum(COLUMNS('^buyer_.*'))
    FROM slices JOIN slice_creatives USING (slice) JOIN buyer_rows USING (creative_id)
    WHERE (SELECT buyer FROM supplied) GROUP BY ALL
),
slice_studio AS (
    SELECT group_level, group_key, slice, report_date, sum(COLUMNS('^studio_[^i].*'))
    FROM slices JOIN studio_rows USING (studio_id)
    WHERE (SELECT studio FROM supplied) GROUP BY ALL
),
group_server AS (
    SELECT group_level, group_key, report_date, sum(COLUMNS('^server_.*s$'))
    FROM report_groups JOIN server_rows USING (server_id)
    WHERE (SELECT server FROM supplied) GROUP BY ALL
),
slice_calendar AS (
    SELECT slice, report_date FROM slice_buyer
    UNION SELECT slice, report_date FROM slice_studio
    UNION SELECT slice, report_date FROM slices JOIN group_server USING (group_level, group_key)
),
slice_days AS (
    SELECT group_level, group_key, slice, studio_id, report_date, g.server_id, buyer_block, server_block, studio_block,
        b.buyer_requested IS NOT NULL AS buyer_reported,
        v.server_impressions IS NOT NULL AS server_reported,
        t.studio_loaded IS NOT NULL AS studio_reported,
        {{block_metrics}}
    FROM slice_calendar JOIN slices USING (slice) JOIN report_groups g USING (group_level, group_key)
    LEFT JOIN slice_buyer b USING (group_level, group_key, slice, report_date)
    LEFT JOIN group_server v USING (group_level, group_key, report_date)
    LEFT JOIN slice_studio t USING (group_level, group_key, slice, report_date)
),
group_day_metrics AS (
    SELECT group_level, group_key, report_date, n_slices, server_id, buyer_block, server_block, studio_block,
        b.buyer_requested IS NOT NULL AS buyer_reported,
        v.server_impressions IS NOT NULL AS server_reported,
        t.studio_loaded IS NOT NULL AS studio_reported,
        {{block_metrics}}
    FROM (SELECT group_level, group_key, report_date, count(*) AS n_slices FROM slice_days GROUP BY ALL)
    JOIN report_groups USING (group_level, group_key)
    LEFT JOIN (SELECT group_level, group_key, report_date, sum(COLUMNS('^buyer_.*')) FROM slice_buyer GROUP BY ALL) b
        USING (group_level, group_key, report_date)
    LEFT JOIN group_server v USING (group_level, group_key, report_date)
    LEFT JOIN (SELECT group_level, group_key, report_date, sum(COLUMNS('^studio_.*')) FROM slice_studio GROUP BY ALL) t
        USING (group_level, group_key, report_date)
),
group_days AS (SELECT *, {{ten_gaps}} FROM group_day_metrics),
group_total_metrics AS (
    SELECT g.*, coalesce(server_present, false) AS server_present, n_days IS NOT NULL AS has_days, {{block_metrics}}
    FROM report_groups g
    LEFT JOIN (
        SELECT group_level, group_key, count(*) AS n_days, bool_or(server_reported) AS server_present, sum({{metrics}})
        FROM group_day_metrics GROUP BY ALL
    ) USING (group_level, group_key)
),
group_totals AS (SELECT {{with_rounded_gaps}} FROM (SELECT *, {{ten_gaps}} FROM group_total_metrics))
