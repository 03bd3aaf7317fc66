-- Defects of each candidate capacity plan and whether it is valid.
WITH copies AS (
    SELECT plan_id, sum(n - 1) AS n_duplicates
    FROM (SELECT plan_id, system_id, zone, technology, capacity_kind, amount, count(*) AS n
          FROM plan_capacity GROUP BY ALL)
    GROUP BY plan_id
), conflicts AS (
    SELECT plan_id, count(*) AS n_conflicts
    FROM (SELECT plan_id, zone, technology, capacity_kind
          FROM plan_capacity GROUP BY ALL
          HAVING count(DISTINCT amount) + max(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) >= 2)
    GROUP BY plan_id
), foreign_zones AS (
    SELECT p.plan_id, count(DISTINCT p.zone) AS n_foreign_zone
    FROM plan_capacity p LEFT JOIN zone_registry z ON z.zone = p.zone
    WHERE z.zone IS NULL OR z.system_id <> p.system_id
    GROUP BY p.plan_id
), per_plan AS (
    SELECT p.plan_id, min(p.system_id) AS system_id, count(*) AS n_rows,
           count(*) FILTER (WHERE p.amount IS NULL) AS n_null,
           count(*) FILTER (WHERE p.amount < 0) AS n_negative,
           count(*) FILTER (WHERE t.technology IS NULL
                            OR NOT ((t.kind = 'generation' AND p.capacity_kind = 'generation')
                                    OR (t.kind = 'storage' AND p.capacity_kind IN ('energy', 'injection', 'extraction'))))
               AS n_bad_technology,
           count(DISTINCT p.system_id) AS n_systems
    FROM plan_capacity p LEFT JOIN tech_params t ON t.technology = p.technology
    GROUP BY p.plan_id
)
SELECT plan_id, system_id, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(coalesce(n_duplicates, 0) AS BIGINT) AS n_duplicates,
       CAST(n_null AS BIGINT) AS n_null, CAST(n_negative AS BIGINT) AS n_negative,
       CAST(coalesce(n_conflicts, 0) AS BIGINT) AS n_conflicts,
       CAST(coalesce(n_foreign_zone, 0) AS BIGINT) AS n_foreign_zone,
       CAST(n_bad_technology AS BIGINT) AS n_bad_technology, CAST(n_systems AS BIGINT) AS n_systems,
       n_null = 0 AND n_negative = 0 AND coalesce(n_conflicts, 0) = 0 AND coalesce(n_foreign_zone, 0) = 0
           AND n_bad_technology = 0 AND n_systems = 1 AS valid
FROM per_plan
LEFT JOIN copies USING (plan_id) LEFT JOIN conflicts USING (plan_id) LEFT JOIN foreign_zones USING (plan_id)
