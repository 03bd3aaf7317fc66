-- Capacity of each valid plan by zone of its system, capacity kind and fitting
-- technology, with absent entries as 0.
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
)
SELECT plan_id, zone, capacity_kind, technology, amount FROM grid
