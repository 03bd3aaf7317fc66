-- Each imported flow against its limit: 0 to itself, in isolated runs and
-- outside the run's system, else 100,000 MWh.
SELECT f.run_id, f.firm, f.from_zone, f.to_zone, f.hour_of_year, f.mwh AS lhs,
       CASE WHEN f.from_zone = f.to_zone OR r.isolated OR zf.zone IS NULL OR zt.zone IS NULL THEN 0.0
            ELSE 100000.0 END AS rhs,
       (CASE WHEN f.from_zone = f.to_zone OR r.isolated OR zf.zone IS NULL OR zt.zone IS NULL THEN 0.0
             ELSE 100000.0 END) - f.mwh AS slack,
       f.mwh > (CASE WHEN f.from_zone = f.to_zone OR r.isolated OR zf.zone IS NULL OR zt.zone IS NULL
                     THEN 0.0 ELSE 100000.0 END) + 1e-6 AS violated
FROM sched_flow f
LEFT JOIN sched_runs r USING (run_id)
LEFT JOIN zone_registry zf ON zf.zone = f.from_zone AND zf.system_id = r.system_id
LEFT JOIN zone_registry zt ON zt.zone = f.to_zone AND zt.system_id = r.system_id
