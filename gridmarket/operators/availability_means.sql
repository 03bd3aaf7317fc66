-- Mean availabilities and demand-curve parameters, total load and hours with
-- any null availability, per zone and year of the hourly panel.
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
)
SELECT zone, year,
       avg(offshore_availability) AS mean_offshore_availability,
       avg(onshore_availability) AS mean_onshore_availability,
       avg(solar_availability) AS mean_solar_availability,
       avg(demand_intercept) AS mean_demand_intercept,
       avg(demand_slope) AS mean_demand_slope,
       sum(load_mwh) AS load_mwh,
       CAST(count(*) FILTER (WHERE offshore_availability IS NULL OR onshore_availability IS NULL
                             OR solar_availability IS NULL) AS BIGINT) AS n_null_availability
FROM panel
GROUP BY zone, year
