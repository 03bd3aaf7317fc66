-- Each zone-hour of an imported run: supply, storage output at the grid,
-- imports and shedding against demand, storage intake and exports.
WITH gen AS (
    SELECT run_id, zone, hour_of_year, sum(mwh) AS v FROM sched_generation GROUP BY ALL
), sto AS (
    SELECT s.run_id, s.zone, s.hour_of_year,
           sum(s.extraction_mwh * t.efficiency_out) AS delivered,
           sum(s.injection_mwh / t.efficiency_in) AS drawn
    FROM sched_storage s LEFT JOIN tech_params t USING (technology) GROUP BY ALL
), imp AS (
    SELECT run_id, to_zone AS zone, hour_of_year, sum(mwh) AS v
    FROM sched_flow WHERE from_zone <> to_zone GROUP BY ALL
), exp AS (
    SELECT run_id, from_zone AS zone, hour_of_year, sum(mwh) AS v
    FROM sched_flow WHERE from_zone <> to_zone GROUP BY ALL
), sides AS (
    SELECT m.run_id, m.zone, m.hour_of_year,
           coalesce(g.v, 0.0) + coalesce(s.delivered, 0.0) + coalesce(i.v, 0.0) + m.shed_mwh AS lhs,
           m.demand_mwh + coalesce(s.drawn, 0.0) + coalesce(e.v, 0.0) AS rhs
    FROM sched_market m
    LEFT JOIN gen g USING (run_id, zone, hour_of_year)
    LEFT JOIN sto s USING (run_id, zone, hour_of_year)
    LEFT JOIN imp i USING (run_id, zone, hour_of_year)
    LEFT JOIN exp e USING (run_id, zone, hour_of_year)
)
SELECT run_id, zone, hour_of_year, lhs, rhs, lhs - rhs AS slack, lhs < rhs - 1e-6 AS violated
FROM sides
