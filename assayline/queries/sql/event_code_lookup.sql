SELECT source, event_code, caev, priority, count(*) AS records FROM checked_records GROUP BY ALL
