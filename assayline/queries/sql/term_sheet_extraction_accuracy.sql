SELECT route, field, count(*) AS documents, count(*) FILTER (found IS NOT DISTINCT FROM keyed) AS correct,
       count(keyed) FILTER (found IS NULL) AS missed, count(found) FILTER (keyed IS NULL) AS spurious,
       count(*) FILTER (found <> keyed) AS wrong, correct / documents AS accuracy
FROM (
    SELECT route,
           unnest(['isin', 'issuer', 'sspa_code', 'currency', 'coupon_pct', 'strike_pct', 'barrier_pct',
                   'initial_fixing', 'final_fixing', 'redemption']) AS field,
           unnest([r.isin, r.issuer, nullif(regexp_replace(r.sspa_code, '\D', '', 'g'), ''), r.currency]
                  || [r.coupon_pct, r.strike_pct, r.barrier_pct]::TEXT[]
                  || [r.initial_fixing, r.final_fixing, r.redemption]::TEXT[]) AS found,
           unnest([l.isin, l.issuer, l.sspa_code, l.currency]
                  || [l.coupon_pct, l.strike_pct, l.barrier_pct]::TEXT[]
                  || [l.initial_fixing, l.final_fixing, l.redemption]::TEXT[]) AS keyed
    FROM term_sheet_routing AS r JOIN term_labels AS l USING (file_path)
)
GROUP BY route, field
