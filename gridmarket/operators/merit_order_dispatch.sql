-- Least-cost hourly dispatch of each valid plan in each qualifying weather year
-- without trade: steps of equal marginal cost form one group, groups fill the
-- zone's load cheapest first (pro rata inside a group), the rest is shed at
-- 1,000,000 EUR/MWh.
WITH panel AS (
WITH gen_lines AS (
    SELECT DISTINCT zone, file_name, line_no, start_date, wind_offshore, wind_onshore, photovoltaics
    FROM gen_export
), gen_parsed AS (
    SELECT zone, line_no,
           try_strptime(trim(start_date), '%b %-d, %Y %-I:%M %p') AS start_ts,
           CASE WHEN regexp_full_match(trim(wind_offshore), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(wind_offshore), ',', '') AS DOUBLE) ELSE 0.0 END AS offshore_mwh,
           CASE WHEN regexp_full_match(trim(wind_onshore), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(wind_onshore), ',', '') AS DOUBLE) ELSE 0.0 END AS onshore_mwh,
           CASE WHEN regexp_full_match(trim(photovoltaics), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(photovoltaics), ',', '') AS DOUBLE) ELSE 0.0 END AS solar_mwh
    FROM gen_lines
), gen AS (
    SELECT zone, year(start_ts) AS year,
           row_number() OVER (PARTITION BY zone, year(start_ts) ORDER BY start_ts, line_no) AS hour_of_year,
           count(*) OVER (PARTITION BY zone, year(start_ts)) AS n_hours,
           start_ts, offshore_mwh, onshore_mwh, solar_mwh
    FROM gen_parsed
    WHERE start_ts IS NOT NULL AND NOT (month(start_ts) = 2 AND day(start_ts) = 29)
), load_lines AS (
    SELECT DISTINCT zone, file_name, line_no, start_date, grid_load FROM load_export
), load_parsed AS (
    SELECT zone, line_no,
           try_strptime(trim(start_date), '%b %-d, %Y %-I:%M %p') AS start_ts,
           CASE WHEN regexp_full_match(trim(grid_load), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(grid_load), ',', '') AS DOUBLE) ELSE 0.0 END AS load_mwh
    FROM load_lines
), load AS (
    SELECT zone, year(start_ts) AS year,
           row_number() OVER (PARTITION BY zone, year(start_ts) ORDER BY start_ts, line_no) AS hour_of_year,
           count(*) OVER (PARTITION BY zone, year(start_ts)) AS n_hours,
           load_mwh
    FROM load_parsed
    WHERE start_ts IS NOT NULL AND NOT (month(start_ts) = 2 AND day(start_ts) = 29)
), price_lines AS (
    SELECT DISTINCT market, file_name, line_no, start_date, price FROM price_export
), price_parsed AS (
    SELECT market, line_no,
           try_strptime(trim(start_date), '%b %-d, %Y %-I:%M %p') AS start_ts,
           CASE WHEN regexp_full_match(trim(price), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(price), ',', '') AS DOUBLE) ELSE 0.0 END AS price
    FROM price_lines
), prices AS (
    SELECT market, year(start_ts) AS year,
           row_number() OVER (PARTITION BY market, year(start_ts) ORDER BY start_ts, line_no) AS hour_of_year,
           count(*) OVER (PARTITION BY market, year(start_ts)) AS n_hours,
           price
    FROM price_parsed
    WHERE start_ts IS NOT NULL AND NOT (month(start_ts) = 2 AND day(start_ts) = 29)
), cap_lines AS (
    SELECT DISTINCT zone, file_name, line_no, start_date, wind_offshore, wind_onshore, photovoltaics
    FROM capacity_export
), cap_parsed AS (
    SELECT zone, line_no,
           year(try_strptime(trim(start_date), '%b %-d, %Y')) AS year,
           CASE WHEN regexp_full_match(trim(wind_offshore), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(wind_offshore), ',', '') AS DOUBLE) ELSE 0.0 END AS offshore_mw,
           CASE WHEN regexp_full_match(trim(wind_onshore), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(wind_onshore), ',', '') AS DOUBLE) ELSE 0.0 END AS onshore_mw,
           CASE WHEN regexp_full_match(trim(photovoltaics), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(photovoltaics), ',', '') AS DOUBLE) ELSE 0.0 END AS solar_mw
    FROM cap_lines
), cap AS (
    SELECT zone, year, offshore_mw, onshore_mw, solar_mw FROM cap_parsed
    WHERE year IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY zone, year ORDER BY line_no DESC) = 1
), joined AS (
    SELECT g.zone, g.year, g.hour_of_year, g.start_ts, l.load_mwh, g.offshore_mwh, g.onshore_mwh,
           g.solar_mwh, p.price, c.offshore_mw, c.onshore_mw, c.solar_mw,
           CASE WHEN p.price <= 0 THEN 1.0 ELSE p.price END AS p
    FROM gen g
    JOIN load l ON l.zone = g.zone AND l.year = g.year AND l.hour_of_year = g.hour_of_year
    JOIN zone_registry z ON z.zone = g.zone
    JOIN prices p ON p.market = z.market AND p.year = g.year AND p.hour_of_year = g.hour_of_year
    JOIN cap c ON c.zone = g.zone AND c.year = g.year
    WHERE g.n_hours = 8760 AND l.n_hours = 8760 AND p.n_hours = 8760
)
SELECT zone, CAST(year AS INTEGER) AS year, CAST(hour_of_year AS INTEGER) AS hour_of_year, start_ts,
       CAST(month(start_ts) AS INTEGER) AS month, CAST(day(start_ts) AS INTEGER) AS day,
       load_mwh, offshore_mwh, onshore_mwh, solar_mwh, price, offshore_mw, onshore_mw, solar_mw,
       CASE WHEN offshore_mwh = 0 AND offshore_mw = 0 THEN 0.0 WHEN offshore_mw = 0 THEN NULL
            ELSE offshore_mwh / offshore_mw END AS offshore_availability,
       CASE WHEN onshore_mwh = 0 AND onshore_mw = 0 THEN 0.0 WHEN onshore_mw = 0 THEN NULL
            ELSE onshore_mwh / onshore_mw END AS onshore_availability,
       CASE WHEN solar_mwh = 0 AND solar_mw = 0 THEN 0.0 WHEN solar_mw = 0 THEN NULL
            ELSE solar_mwh / solar_mw END AS solar_availability,
       p * (1 - 1 / -0.2) AS demand_intercept,
       CASE WHEN load_mwh = 0 THEN NULL ELSE p / (-0.2 * load_mwh) END AS demand_slope
FROM joined
), valid AS (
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
), system_years AS (
    SELECT z.system_id, p.year
    FROM panel p JOIN zone_registry z ON z.zone = p.zone
    GROUP BY z.system_id, p.year
    HAVING count(DISTINCT p.zone) = (SELECT count(*) FROM zone_registry r WHERE r.system_id = z.system_id)
), scenarios AS (
    SELECT v.plan_id, v.system_id, y.year FROM valid v JOIN system_years y ON y.system_id = v.system_id
), capacity AS (
    SELECT DISTINCT plan_id, zone, technology, amount FROM plan_capacity WHERE capacity_kind = 'generation'
), steps AS (
    SELECT s.plan_id, s.year, p.zone, p.hour_of_year, p.load_mwh, t.technology,
           coalesce(t.marginal_cost, 0.0) AS c,
           coalesce(CASE t.technology WHEN 'Wind offshore' THEN p.offshore_availability
                                      WHEN 'Wind onshore' THEN p.onshore_availability
                                      WHEN 'Photovoltaics' THEN p.solar_availability
                                      WHEN 'Loss of Load' THEN 1.0 ELSE 0.0 END, 0.0)
               * coalesce(k.amount, 0.0) AS u
    FROM scenarios s
    JOIN zone_registry z ON z.system_id = s.system_id
    JOIN panel p ON p.zone = z.zone AND p.year = s.year
    CROSS JOIN (SELECT technology, marginal_cost FROM tech_params WHERE kind = 'generation') t
    LEFT JOIN capacity k ON k.plan_id = s.plan_id AND k.zone = p.zone AND k.technology = t.technology
), grouped AS (
    SELECT *,
           sum(u) OVER (PARTITION BY plan_id, year, zone, hour_of_year, c) AS group_size,
           sum(u) OVER (PARTITION BY plan_id, year, zone, hour_of_year ORDER BY c
                        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               - sum(u) OVER (PARTITION BY plan_id, year, zone, hour_of_year, c) AS cheaper
    FROM steps
), dispatched AS (
    SELECT *, CASE WHEN group_size > 0
                   THEN least(greatest(load_mwh - cheaper, 0.0), group_size) * u / group_size
                   ELSE 0.0 END AS output
    FROM grouped
), zone_hours AS (
    SELECT plan_id, year, zone, hour_of_year, load_mwh,
           coalesce(sum(output) FILTER (WHERE technology = 'Wind offshore'), 0.0) AS offshore_mwh,
           coalesce(sum(output) FILTER (WHERE technology = 'Wind onshore'), 0.0) AS onshore_mwh,
           coalesce(sum(output) FILTER (WHERE technology = 'Photovoltaics'), 0.0) AS solar_mwh,
           coalesce(sum(output) FILTER (WHERE technology = 'Loss of Load'), 0.0) AS loss_of_load_mwh,
           greatest(load_mwh - sum(u), 0.0) AS shed_mwh,
           coalesce(max(c) FILTER (WHERE output > 0), 0.0) AS top_cost,
           sum(c * output) AS generation_cost
    FROM dispatched
    GROUP BY plan_id, year, zone, hour_of_year, load_mwh
)
SELECT plan_id, year, zone, hour_of_year, load_mwh, offshore_mwh, onshore_mwh, solar_mwh, loss_of_load_mwh,
       shed_mwh, CASE WHEN shed_mwh > 0 THEN 1000000.0 ELSE top_cost END AS price,
       generation_cost + 1000000.0 * shed_mwh AS operating_cost
FROM zone_hours
