WITH {{row_states}},
instants AS (
    SELECT *, [creative_id, studio_id, server_id] AS ids FROM row_states
    QUALIFY row_number() OVER (PARTITION BY row_ord, edited_at ORDER BY edit_id DESC) = 1
),
changes AS (
    SELECT * FROM instants
    QUALIFY ids IS DISTINCT FROM lag(ids) OVER (PARTITION BY row_ord ORDER BY edited_at NULLS FIRST)
),
stretches AS (
    SELECT *, lead(edited_at) OVER (PARTITION BY row_ord ORDER BY edited_at NULLS FIRST) AS valid_to FROM changes
)
SELECT row_ord, CAST(row_number() OVER (PARTITION BY row_ord ORDER BY edited_at NULLS FIRST) AS INTEGER) AS version_num,
    creative_id, studio_id, server_id, edited_at AS valid_from, valid_to
FROM stretches WHERE coalesce(creative_id, studio_id, server_id) IS NOT NULL
