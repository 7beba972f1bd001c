SELECT file_path, ts_id, length(ts_text)::INT AS text_length,
       [names[n] FOR n IN range(1, 11) IF coalesce(written[n], '') = ''] AS missing_terms,
       [names[n] FOR n IN range(1, 11) IF written[n] <> '' AND typed[n] IS NULL] AS untyped_terms,
       errors, route,
       CASE WHEN route = 'AUTO_ACCEPT' THEN NULL WHEN coalesce(ts_text, '') = '' THEN 'PARSING'
            WHEN NOT list_has_all(['issuer', 'sspa_code'], missing_terms) THEN 'EXTRACTION'
            WHEN len(untyped_terms) > 0 THEN 'TYPING' ELSE 'CHECKS' END AS failed_stage
FROM (
    SELECT file_path, errors, route,
           ['isin', 'issuer', 'sspa_code', 'currency', 'coupon_pct', 'strike_pct', 'barrier_pct', 'initial_fixing',
            'final_fixing', 'redemption'] AS names,
           [isin, issuer, sspa_code, currency, coupon_pct::TEXT, strike_pct::TEXT, barrier_pct::TEXT,
            initial_fixing::TEXT, final_fixing::TEXT, redemption::TEXT] AS typed
    FROM term_sheet_routing
)
JOIN term_sheet_text USING (file_path)
LEFT JOIN (
    SELECT file_path, [isin, issuer, sspa_code, currency, coupon_pct_pa, strike_pct, barrier_pct, initial_fixing_date,
                       final_fixing_date, redemption_date] AS written
    FROM (SELECT file_path, terms.* FROM term_extractions)
) USING (file_path)
