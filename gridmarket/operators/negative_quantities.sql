-- Quantities below -1e-6 in imported schedules and candidate plans, counted
-- per run (plan for plan rows), table and column, with the smallest value.
WITH v AS (
    SELECT run_id, 'sched_generation' AS "table", 'mwh' AS "column", mwh AS value FROM sched_generation
    UNION ALL SELECT run_id, 'sched_storage', 'injection_mwh', injection_mwh FROM sched_storage
    UNION ALL SELECT run_id, 'sched_storage', 'extraction_mwh', extraction_mwh FROM sched_storage
    UNION ALL SELECT run_id, 'sched_storage', 'level_mwh', level_mwh FROM sched_storage
    UNION ALL SELECT run_id, 'sched_flow', 'mwh', mwh FROM sched_flow
    UNION ALL SELECT run_id, 'sched_market', 'demand_mwh', demand_mwh FROM sched_market
    UNION ALL SELECT run_id, 'sched_market', 'shed_mwh', shed_mwh FROM sched_market
    UNION ALL SELECT plan_id, 'plan_capacity', 'amount', amount
              FROM (SELECT DISTINCT * FROM plan_capacity)
)
SELECT run_id, "table", "column", CAST(count(*) AS BIGINT) AS n_negative, min(value) AS min_value
FROM v
WHERE value < -1e-6
GROUP BY ALL
