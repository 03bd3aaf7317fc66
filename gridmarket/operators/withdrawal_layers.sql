-- Stacked withdrawal layers below zero per imported run, zone and hour:
-- storage intake at the grid by technology, then exports.
WITH layers(layer_rank, layer, source, tech) AS (
    VALUES (1, 'Storage Injection - Battery', 's', 'Battery'),
           (2, 'Storage Injection - Hydrogen', 's', 'Hydrogen'),
           (3, 'Exports', 'e', NULL)
), inj AS (
    SELECT s.run_id, s.zone, s.hour_of_year, s.technology, sum(s.injection_mwh / t.efficiency_in) AS v
    FROM sched_storage s LEFT JOIN tech_params t USING (technology) GROUP BY ALL
), exp AS (
    SELECT run_id, from_zone AS zone, hour_of_year, sum(mwh) AS v
    FROM sched_flow WHERE from_zone <> to_zone GROUP BY ALL
), vals AS (
    SELECT m.run_id, m.zone, m.hour_of_year, l.layer, l.layer_rank,
           coalesce(CASE l.source WHEN 's' THEN s.v ELSE e.v END, 0.0) AS value
    FROM sched_market m CROSS JOIN layers l
    LEFT JOIN inj s ON l.source = 's' AND s.run_id = m.run_id AND s.zone = m.zone
                   AND s.hour_of_year = m.hour_of_year AND s.technology = l.tech
    LEFT JOIN exp e ON l.source = 'e' AND e.run_id = m.run_id AND e.zone = m.zone
                   AND e.hour_of_year = m.hour_of_year
), stacked AS (
    SELECT *, -coalesce(sum(value) OVER (PARTITION BY run_id, zone, hour_of_year ORDER BY layer_rank
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS upper
    FROM vals
)
SELECT run_id, zone, hour_of_year, layer, CAST(layer_rank AS INTEGER) AS layer_rank, value,
       upper - value AS lower, upper
FROM stacked
