WITH restored AS (SELECT * FROM golden_with_lei_before_20260501)
SELECT *, 'REMOVED' AS restore_action FROM daily_job ANTI JOIN restored USING (isin, caev, ex_date)
UNION ALL SELECT *, 'REVERTED' FROM (SELECT * FROM restored EXCEPT SELECT * FROM daily_job)
UNION ALL SELECT *, 'UNCHANGED' FROM (SELECT * FROM restored INTERSECT SELECT * FROM daily_job)
