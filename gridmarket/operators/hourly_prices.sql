-- Hourly day-ahead price per market: each export line once, 29 February
-- dropped, numbered within market and calendar year by time, then line.
WITH lines AS (
    SELECT DISTINCT market, file_name, line_no, start_date, price FROM price_export
), parsed AS (
    SELECT market, line_no,
           try_strptime(trim(start_date), '%b %-d, %Y %-I:%M %p') AS start_ts,
           CASE WHEN regexp_full_match(trim(price), '-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?')
                THEN CAST(replace(trim(price), ',', '') AS DOUBLE) ELSE 0.0 END AS price
    FROM lines
)
SELECT market,
       CAST(year(start_ts) AS INTEGER) AS year,
       CAST(row_number() OVER (PARTITION BY market, year(start_ts) ORDER BY start_ts, line_no) AS INTEGER)
           AS hour_of_year,
       start_ts,
       price
FROM parsed
WHERE start_ts IS NOT NULL AND NOT (month(start_ts) = 2 AND day(start_ts) = 29)
