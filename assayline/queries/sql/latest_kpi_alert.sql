SELECT *, coalesce(stp_pct < threshold, false) AS fired FROM (SELECT unnest([80, 95]) AS threshold, * FROM quality_kpi)
