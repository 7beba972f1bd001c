WITH actions AS (
    SELECT isin, caev, ex_date,
           CASE WHEN a.isin IS NULL THEN 'INSERTED' WHEN b.isin IS NULL THEN 'KEPT'
                WHEN (a.gross_rate, a.pay_date, a.lei) IS DISTINCT FROM (b.gross_rate, b.pay_date, b.lei) THEN 'UPDATED'
                ELSE 'UNCHANGED' END AS merge_action
    FROM golden_with_lei_before_20260901 AS a FULL JOIN golden_with_lei AS b USING (isin, caev, ex_date)
)
SELECT * FROM golden_with_lei JOIN actions USING (isin, caev, ex_date) WHERE merge_action IN ('INSERTED', 'UPDATED')
UNION ALL
SELECT * FROM golden_with_lei_before_20260901 JOIN actions USING (isin, caev, ex_date)
WHERE merge_action IN ('UNCHANGED', 'KEPT')
