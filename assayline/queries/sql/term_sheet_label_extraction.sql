WITH table_rows AS (
    SELECT file_path, element_no, generate_subscripts(found, 1) AS row_no, unnest(found) AS markup
    FROM (
        SELECT *, regexp_extract_all(content, '(?is)<tr(\s[^>]*)?>(.*?)</tr\s*>', 2) AS found
        FROM term_sheet_elements
        WHERE element_type = 'table'
    )
), pairs AS (
    SELECT file_path, [element_no, row_no] AS place,
           [regexp_replace(regexp_replace(cell, '<[^>]*>', '', 'g').replace('&lt;', '<').replace('&gt;',
               '>').replace('&amp;', '&'),
                           '^[[:space:]]+|[[:space:]]+$', '', 'g') FOR cell IN cells] AS pair
    FROM (
        SELECT file_path, element_no, row_no, regexp_extract_all(markup, '(?is)<t[dh](\s[^>]*)?>(.*?)</t[dh]\s*>',
               2) AS cells
        FROM table_rows
        UNION ALL
        SELECT file_path, element_no, 1, [content[:instr(content, ':') - 1], content[instr(content, ':') + 1:]]
        FROM term_sheet_elements
        WHERE element_type = 'text' AND contains(content, ':')
    )
    WHERE len(cells) >= 2
)
SELECT file_path, nullif(COLUMNS(* EXCLUDE (file_path)), '')
FROM (
    SELECT file_path,
           arg_min(pair[2], place) FILTER (pair[1] ILIKE 'ISIN%') AS isin,
           arg_min(pair[2], place) FILTER (pair[1] ILIKE 'Issuer%') AS issuer,
           arg_min(pair[2], place) FILTER (pair[1] ILIKE 'Product type%') AS sspa_code,
           arg_min(pair[2], place) FILTER (pair[1] ILIKE 'Currency%') AS currency,
           arg_min(pair[2], place) FILTER (pair[1] ILIKE 'Coupon%') AS coupon_pct_pa,
           arg_min(pair[2], place) FILTER (pair[1] ILIKE 'Strike%') AS strike_pct,
           arg_min(pair[2], place) FILTER (pair[1] ILIKE 'Barrier%') AS barrier_pct,
           arg_min(pair[2], place) FILTER (pair[1] ILIKE 'Initial fixing%') AS initial_fixing_date,
           arg_min(pair[2], place) FILTER (pair[1] ILIKE 'Final fixing%') AS final_fixing_date,
           arg_min(pair[2], place) FILTER (pair[1] ILIKE 'Redemption%') AS redemption_date
    FROM term_sheet_files LEFT JOIN pairs USING (file_path)
    GROUP BY file_path
)
