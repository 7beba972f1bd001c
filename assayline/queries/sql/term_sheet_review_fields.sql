SELECT file_path, ts_id,
       unnest(['issuer', 'isin', 'sspa_code', 'currency', 'coupon_pct', 'strike_pct', 'barrier_pct',
               'initial_fixing', 'final_fixing', 'redemption']) AS field,
       unnest(['Issuer', 'ISIN', 'Product type', 'Currency', 'Coupon', 'Strike', 'Barrier',
               'Initial fixing', 'Final fixing', 'Redemption']) AS label,
       unnest([coalesce(shown, 'not found') FOR shown IN
               [issuer, routed.isin, product_name, currency, coupon_pct::TEXT::DECIMAL(38, 2) || '% p.a.']
               || [rtrim(rtrim(number::TEXT::DECIMAL(38, 4)::TEXT, '0'), '.') || '%'
                   FOR number IN [strike_pct, barrier_pct]]
               || [strftime(day, '%d %b %Y') FOR day IN [initial_fixing, final_fixing, redemption]]]) AS display_value,
       unnest([list_contains(errors, code) FOR code IN
               ['', 'ISIN_INVALID', '', 'CCY_INVALID', 'COUPON_IMPLAUSIBLE', '', 'BARRIER_NOT_BELOW_STRIKE',
                'DATES_MISSING_OR_ORDER', 'DATES_MISSING_OR_ORDER', 'DATES_MISSING_OR_ORDER']]) AS flagged
FROM term_sheet_routing AS routed JOIN term_sheet_review USING (file_path, ts_id)
