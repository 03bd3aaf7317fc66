-- Yearly energy balance per imported run and zone: generation by technology,
-- storage at the grid, trade, demand, shedding and prices.
WITH zones AS (
    SELECT run_id, zone, sum(demand_mwh) AS demand_mwh, sum(shed_mwh) AS shed_mwh, avg(price) AS mean_price,
           CASE WHEN sum(demand_mwh) = 0 THEN NULL ELSE sum(price * demand_mwh) / sum(demand_mwh) END
               AS demand_weighted_price
    FROM sched_market GROUP BY ALL
), gen AS (
    SELECT run_id, zone,
           sum(mwh) FILTER (WHERE technology = 'Wind offshore') AS offshore_mwh,
           sum(mwh) FILTER (WHERE technology = 'Wind onshore') AS onshore_mwh,
           sum(mwh) FILTER (WHERE technology = 'Photovoltaics') AS solar_mwh,
           sum(mwh) FILTER (WHERE technology = 'Loss of Load') AS loss_of_load_mwh
    FROM sched_generation GROUP BY ALL
), sto AS (
    SELECT s.run_id, s.zone, sum(s.extraction_mwh * t.efficiency_out) AS delivered_mwh,
           sum(s.injection_mwh / t.efficiency_in) AS drawn_mwh
    FROM sched_storage s LEFT JOIN tech_params t USING (technology) GROUP BY ALL
), imp AS (
    SELECT run_id, to_zone AS zone, sum(mwh) AS v FROM sched_flow WHERE from_zone <> to_zone GROUP BY ALL
), exp AS (
    SELECT run_id, from_zone AS zone, sum(mwh) AS v FROM sched_flow WHERE from_zone <> to_zone GROUP BY ALL
)
SELECT z.run_id, z.zone,
       coalesce(g.offshore_mwh, 0.0) AS offshore_mwh, coalesce(g.onshore_mwh, 0.0) AS onshore_mwh,
       coalesce(g.solar_mwh, 0.0) AS solar_mwh, coalesce(g.loss_of_load_mwh, 0.0) AS loss_of_load_mwh,
       coalesce(s.delivered_mwh, 0.0) AS delivered_mwh, coalesce(s.drawn_mwh, 0.0) AS drawn_mwh,
       coalesce(i.v, 0.0) AS imports_mwh, coalesce(e.v, 0.0) AS exports_mwh,
       z.demand_mwh, z.shed_mwh, z.mean_price, z.demand_weighted_price
FROM zones z
LEFT JOIN gen g USING (run_id, zone) LEFT JOIN sto s USING (run_id, zone)
LEFT JOIN imp i USING (run_id, zone) LEFT JOIN exp e USING (run_id, zone)
