-- Expected system cost of each plan and regime of the stochastic runs: its
-- investment plus the mean operating cost over equally likely weather years.
WITH investment AS (
WITH valid AS (
    SELECT plan_id, min(system_id) AS system_id FROM plan_capacity p GROUP BY plan_id
    HAVING count(*) FILTER (WHERE amount IS NULL OR amount < 0) = 0
       AND count(DISTINCT system_id) = 1
       AND count(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM tech_params t WHERE t.technology = p.technology
               AND ((t.kind = 'generation' AND p.capacity_kind = 'generation')
                    OR (t.kind = 'storage' AND p.capacity_kind IN ('energy', 'injection', 'extraction'))))) = 0
       AND count(*) FILTER (WHERE NOT EXISTS (
               SELECT 1 FROM zone_registry z WHERE z.zone = p.zone AND z.system_id = p.system_id)) = 0
       AND plan_id NOT IN (
           SELECT plan_id FROM plan_capacity GROUP BY plan_id, zone, technology, capacity_kind
           HAVING count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) >= 2)
), pairs AS (
    SELECT 'generation' AS capacity_kind, technology FROM tech_params WHERE kind = 'generation'
    UNION ALL
    SELECT k.capacity_kind, technology FROM tech_params,
           (VALUES ('energy'), ('injection'), ('extraction')) k(capacity_kind)
    WHERE kind = 'storage'
), entries AS (
    SELECT DISTINCT plan_id, zone, technology, capacity_kind, amount FROM plan_capacity
), grid AS (
    SELECT v.plan_id, z.zone, pr.capacity_kind, pr.technology, coalesce(e.amount, 0.0) AS amount
    FROM valid v
    JOIN zone_registry z ON z.system_id = v.system_id
    CROSS JOIN pairs pr
    LEFT JOIN entries e ON e.plan_id = v.plan_id AND e.zone = z.zone
                       AND e.technology = pr.technology AND e.capacity_kind = pr.capacity_kind
), annual AS (
    SELECT technology, 0.05 / (1 - power(1.05, -lifetime_years)) AS annuity,
           invest_per_mw, invest_per_mwh, invest_per_mw_in, invest_per_mw_out FROM tech_params
), costs AS (
    SELECT g.plan_id,
           sum(CASE WHEN capacity_kind = 'generation' THEN amount * annuity * invest_per_mw END) AS g,
           sum(CASE WHEN capacity_kind = 'energy' THEN amount * annuity * invest_per_mwh END) AS e,
           sum(CASE WHEN capacity_kind = 'injection' THEN amount * annuity * invest_per_mw_in END) AS i,
           sum(CASE WHEN capacity_kind = 'extraction' THEN amount * annuity * invest_per_mw_out END) AS x
    FROM grid g JOIN annual a USING (technology) GROUP BY g.plan_id
)
SELECT plan_id, g AS generation_cost, e AS energy_cost, i AS injection_cost, x AS extraction_cost,
       g + e + i + x AS investment_cost
FROM costs
), operating AS (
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
), per_year AS (
    SELECT r.plan_id, r.isolated, r.year, avg(o.operating_cost) AS operating_cost
    FROM sched_runs r LEFT JOIN operating o ON o.run_id = r.run_id
    WHERE r.model = 'stochastic'
    GROUP BY r.plan_id, r.isolated, r.year
), per_plan AS (
    SELECT plan_id, isolated, CAST(count(*) AS BIGINT) AS n_years, avg(operating_cost) AS mean_operating_cost
    FROM per_year GROUP BY plan_id, isolated
)
SELECT p.plan_id, p.isolated, p.n_years, i.investment_cost, p.mean_operating_cost,
       i.investment_cost + p.mean_operating_cost AS value
FROM per_plan p LEFT JOIN investment i ON i.plan_id = p.plan_id
