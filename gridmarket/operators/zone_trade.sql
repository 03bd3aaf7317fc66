-- Gross imports and exports per run, zone and hour over all firms, without
-- flows from a zone to itself.
WITH imports AS (
    SELECT run_id, to_zone AS zone, hour_of_year, sum(mwh) AS mwh
    FROM sched_flow WHERE from_zone <> to_zone GROUP BY ALL
), exports AS (
    SELECT run_id, from_zone AS zone, hour_of_year, sum(mwh) AS mwh
    FROM sched_flow WHERE from_zone <> to_zone GROUP BY ALL
)
SELECT m.run_id, m.zone, m.hour_of_year,
       coalesce(i.mwh, 0.0) AS imports_mwh,
       coalesce(e.mwh, 0.0) AS exports_mwh,
       coalesce(i.mwh, 0.0) - coalesce(e.mwh, 0.0) AS net_import_mwh
FROM sched_market m
LEFT JOIN imports i USING (run_id, zone, hour_of_year)
LEFT JOIN exports e USING (run_id, zone, hour_of_year)
