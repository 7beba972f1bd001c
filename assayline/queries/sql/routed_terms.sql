SELECT read_by, file_path, upper(regexp_extract(file_path, '/(ts\d+)_', 1)) AS ts_id,
       terms.* EXCLUDE (read_by, file_path),
       IF(isin IN (SELECT isin FROM valid_isins), [], ['ISIN_INVALID'])
       || IF(regexp_full_match(currency, '[A-Z]{3}'), [], ['CCY_INVALID'])
       || IF(coupon_pct > 0 AND coupon_pct <= 30, [], ['COUPON_IMPLAUSIBLE'])
       || IF(barrier_pct < strike_pct, [], ['BARRIER_NOT_BELOW_STRIKE'])
       || IF(initial_fixing < final_fixing AND final_fixing <= redemption, [], ['DATES_MISSING_OR_ORDER']) AS errors
FROM (
    SELECT 'model' AS read_by, file_path FROM term_sheet_parses
    UNION ALL SELECT 'label', file_path FROM term_sheet_files
)
LEFT JOIN typed_terms AS terms USING (read_by, file_path)
