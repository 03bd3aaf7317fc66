-- Hourly grid load per zone: each export line once, 29 February dropped,
-- numbered within zone and calendar year by time, then line number.
WITH lines AS (
    SELECT DISTINCT zone, file_name, line_no, start_date, grid_load FROM load_export
), parsed AS (
    SELECT zone, line_no,
           try_strptime(trim(start_date), '%b %-d, %Y %-I:%M %p') AS start_ts,
           CASE WHEN regexp_full_match(trim(grid_load), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(grid_load), ',', '') AS DOUBLE) ELSE 0.0 END AS load_mwh
    FROM lines
)
SELECT zone,
       CAST(year(start_ts) AS INTEGER) AS year,
       CAST(row_number() OVER (PARTITION BY zone, year(start_ts) ORDER BY start_ts, line_no) AS INTEGER)
           AS hour_of_year,
       start_ts,
       CAST(month(start_ts) AS INTEGER) AS month,
       CAST(day(start_ts) AS INTEGER) AS day,
       load_mwh
FROM parsed
WHERE start_ts IS NOT NULL AND NOT (month(start_ts) = 2 AND day(start_ts) = 29)
