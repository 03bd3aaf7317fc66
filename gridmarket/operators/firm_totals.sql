-- Imported generation and storage schedules summed over firms.
SELECT run_id, 'generation' AS quantity, technology, zone, hour_of_year, sum(mwh) AS mwh
FROM sched_generation GROUP BY ALL
UNION ALL
SELECT run_id, 'injection', technology, zone, hour_of_year, sum(injection_mwh)
FROM sched_storage GROUP BY ALL
UNION ALL
SELECT run_id, 'extraction', technology, zone, hour_of_year, sum(extraction_mwh)
FROM sched_storage GROUP BY ALL
UNION ALL
SELECT run_id, 'level', technology, zone, hour_of_year, sum(level_mwh)
FROM sched_storage GROUP BY ALL
