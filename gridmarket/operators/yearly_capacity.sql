-- Installed offshore, onshore and solar capacity per zone and year; of two
-- distinct lines for one zone and year the later line wins.
WITH lines AS (
    SELECT DISTINCT zone, file_name, line_no, start_date, wind_offshore, wind_onshore, photovoltaics
    FROM capacity_export
), parsed AS (
    SELECT zone, line_no,
           CAST(year(try_strptime(trim(start_date), '%b %-d, %Y')) AS INTEGER) AS year,
           CASE WHEN regexp_full_match(trim(wind_offshore), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(wind_offshore), ',', '') AS DOUBLE) ELSE 0.0 END AS offshore_mw,
           CASE WHEN regexp_full_match(trim(wind_onshore), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(wind_onshore), ',', '') AS DOUBLE) ELSE 0.0 END AS onshore_mw,
           CASE WHEN regexp_full_match(trim(photovoltaics), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(photovoltaics), ',', '') AS DOUBLE) ELSE 0.0 END AS solar_mw
    FROM lines
)
SELECT zone, year, offshore_mw, onshore_mw, solar_mw
FROM parsed
WHERE year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY zone, year ORDER BY line_no DESC) = 1
