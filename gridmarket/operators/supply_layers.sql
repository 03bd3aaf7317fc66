-- Stacked supply layers per imported run, zone and hour: generation by
-- technology, storage output at the grid, then imports.
WITH layers(layer_rank, layer, source, tech) AS (
    VALUES (1, 'Generation - Wind offshore', 'g', 'Wind offshore'),
           (2, 'Generation - Wind onshore', 'g', 'Wind onshore'),
           (3, 'Generation - Photovoltaics', 'g', 'Photovoltaics'),
           (4, 'Generation - Loss of Load', 'g', 'Loss of Load'),
           (5, 'Storage Extraction - Battery', 'x', 'Battery'),
           (6, 'Storage Extraction - Hydrogen', 'x', 'Hydrogen'),
           (7, 'Imports', 'i', NULL)
), gen AS (
    SELECT run_id, zone, hour_of_year, technology, sum(mwh) AS v FROM sched_generation GROUP BY ALL
), ext AS (
    SELECT s.run_id, s.zone, s.hour_of_year, s.technology, sum(s.extraction_mwh * t.efficiency_out) AS v
    FROM sched_storage s LEFT JOIN tech_params t USING (technology) GROUP BY ALL
), imp AS (
    SELECT run_id, to_zone AS zone, hour_of_year, sum(mwh) AS v
    FROM sched_flow WHERE from_zone <> to_zone GROUP BY ALL
), vals AS (
    SELECT m.run_id, m.zone, m.hour_of_year, l.layer, l.layer_rank,
           coalesce(CASE l.source WHEN 'g' THEN g.v WHEN 'x' THEN x.v ELSE i.v END, 0.0) AS value
    FROM sched_market m CROSS JOIN layers l
    LEFT JOIN gen g ON l.source = 'g' AND g.run_id = m.run_id AND g.zone = m.zone
                   AND g.hour_of_year = m.hour_of_year AND g.technology = l.tech
    LEFT JOIN ext x ON l.source = 'x' AND x.run_id = m.run_id AND x.zone = m.zone
                   AND x.hour_of_year = m.hour_of_year AND x.technology = l.tech
    LEFT JOIN imp i ON l.source = 'i' AND i.run_id = m.run_id AND i.zone = m.zone
                   AND i.hour_of_year = m.hour_of_year
), stacked AS (
    SELECT *, coalesce(sum(value) OVER (PARTITION BY run_id, zone, hour_of_year ORDER BY layer_rank
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS lower
    FROM vals
)
SELECT run_id, zone, hour_of_year, layer, CAST(layer_rank AS INTEGER) AS layer_rank, value,
       lower, lower + value AS upper
FROM stacked
