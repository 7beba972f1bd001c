SELECT 'kpi' AS dataset, count(*) AS row_count FROM quality_kpi
UNION ALL SELECT 'alert', count(*) FROM quality_kpi
UNION ALL SELECT 'failures_by_rule', count(*) FROM failures_by_rule
UNION ALL SELECT 'source_conflicts', count(*) FROM source_conflicts
UNION ALL SELECT 'golden_report', count(*) FROM golden_report
UNION ALL SELECT 'quarantine_queue', count(*) FROM quarantine_queue
UNION ALL SELECT 'single_source_events', count(*) FROM single_source_events
