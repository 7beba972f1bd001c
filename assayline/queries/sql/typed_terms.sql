-- The terms read by the model and those found by label, typed.
SELECT read_by, file_path, isin, issuer, sspa_code, upper(currency) AS currency,
       numbers[1] AS coupon_pct, numbers[2] AS strike_pct, numbers[3] AS barrier_pct,
       days[1] AS initial_fixing, days[2] AS final_fixing, days[3] AS redemption
FROM (
    SELECT *,
           [TRY_CAST(regexp_extract(replace(written, ',', '.'), '\d+(\.\d+)?') AS DOUBLE)
            FOR written IN [coupon_pct_pa, strike_pct, barrier_pct]] AS numbers,
           [CASE WHEN regexp_full_match(written, '\d\d\.\d\d\.\d{4}|\d{4}-\d\d-\d\d')
                 THEN try_strptime(written, ['%d.%m.%Y', '%Y-%m-%d'])::DATE END
            FOR written IN [initial_fixing_date, final_fixing_date, redemption_date]] AS days
    FROM (
        SELECT 'model' AS read_by, file_path, terms.* FROM term_extractions
        UNION ALL SELECT 'label', * FROM term_sheet_label_extraction
    )
)
