-- Each store's level against the previous hour's level plus injection minus
-- extraction; hour 1 follows the store's last hour (cyclic year).
WITH s AS (
    SELECT *, max(hour_of_year) OVER (PARTITION BY run_id, firm, technology, zone) AS last_hour
    FROM sched_storage
), j AS (
    SELECT s.run_id, s.firm, s.technology, s.zone, s.hour_of_year, s.level_mwh AS lhs,
           p.level_mwh + s.injection_mwh - s.extraction_mwh AS rhs
    FROM s LEFT JOIN sched_storage p
      ON p.run_id = s.run_id AND p.firm = s.firm AND p.technology = s.technology AND p.zone = s.zone
     AND p.hour_of_year = CASE WHEN s.hour_of_year = 1 THEN s.last_hour ELSE s.hour_of_year - 1 END
)
SELECT run_id, firm, technology, zone, hour_of_year, lhs, rhs, rhs - lhs AS slack,
       coalesce(abs(rhs - lhs) > 1e-6, true) AS violated
FROM j
