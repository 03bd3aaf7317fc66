-- Operating cost of each imported run: generation at marginal cost, transport
-- at 1 EUR/MWh between distinct zones, and shedding at 1,000,000 EUR/MWh.
WITH gen AS (
    SELECT g.run_id, sum(t.marginal_cost * g.mwh) AS cost,
           bool_or(t.technology IS NULL) AS unknown_technology
    FROM sched_generation g LEFT JOIN tech_params t ON t.technology = g.technology
    GROUP BY g.run_id
), trans AS (
    SELECT run_id, 1.0 * sum(mwh) AS cost FROM sched_flow WHERE from_zone <> to_zone GROUP BY run_id
), shed AS (
    SELECT run_id, 1000000.0 * sum(shed_mwh) AS cost FROM sched_market GROUP BY run_id
), parts AS (
    SELECT r.run_id,
           CASE WHEN g.unknown_technology THEN NULL ELSE coalesce(g.cost, 0.0) END AS generation_cost,
           coalesce(t.cost, 0.0) AS transport_cost,
           coalesce(s.cost, 0.0) AS shedding_cost
    FROM sched_runs r
    LEFT JOIN gen g USING (run_id) LEFT JOIN trans t USING (run_id) LEFT JOIN shed s USING (run_id)
)
SELECT run_id, generation_cost, transport_cost, shedding_cost,
       generation_cost + transport_cost + shedding_cost AS operating_cost
FROM parts
