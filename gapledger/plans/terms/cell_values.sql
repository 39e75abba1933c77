-- What each text in `cell_texts` means as an ID, as a day and as a number.
cell_values AS (
    SELECT
        cell,
        trimmed = '' AS is_blank,
        CASE WHEN lower(bare) NOT IN ('', 'nan') THEN bare END AS id,
        CASE WHEN regexp_matches(year_first, '^\d{4}-\d\d?-\d\d?([ T]|$)') AND year_first NOT LIKE '0000%'
             THEN TRY_CAST(regexp_extract(year_first, '^[\d-]+') AS DATE) END AS day,
        CASE WHEN regexp_full_match(trimmed, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(TRY_CAST(trimmed AS DOUBLE))
             THEN TRY_CAST(trimmed AS DOUBLE) END AS number,
        regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND isfinite(TRY_CAST(bare AS DOUBLE)) AS is_number_without_commas
    FROM (
        SELECT
            cell,
            regexp_replace(cell, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS trimmed,
            regexp_replace(replace(cell, ',', ''), '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS bare,
            regexp_replace(trimmed, '^(\d\d?)/(\d\d?)/(\d{4})([ T]|$)', '\3-\1-\2 ') AS year_first
        FROM (SELECT DISTINCT cell FROM cell_texts)
    )
)
