-- Smallest storage capacities a cyclic schedule needs: levels are the running
-- net injection less its minimum over the year; stored levels are ignored.
WITH running AS (
    SELECT run_id, firm, technology, zone, hour_of_year, injection_mwh, extraction_mwh,
           sum(injection_mwh - extraction_mwh) OVER (
               PARTITION BY run_id, firm, technology, zone ORDER BY hour_of_year
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS net
    FROM sched_storage
), levels AS (
    SELECT *, net - min(net) OVER (PARTITION BY run_id, firm, technology, zone) AS level_mwh FROM running
)
SELECT run_id, firm, technology, zone,
       max(level_mwh) AS energy_mwh,
       max(injection_mwh) AS injection_mw,
       max(extraction_mwh) AS extraction_mw,
       sum(injection_mwh) - sum(extraction_mwh) AS net_mwh,
       abs(sum(injection_mwh) - sum(extraction_mwh)) <= 1e-6 AS cyclic
FROM levels
GROUP BY ALL
