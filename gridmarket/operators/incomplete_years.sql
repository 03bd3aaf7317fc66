-- Series and calendar years whose line count, each line once and without
-- 29 February, is not 8,760.
WITH lines AS (
    SELECT DISTINCT 'generation' AS source, zone AS series, file_name, line_no, start_date FROM gen_export
    UNION ALL
    SELECT DISTINCT 'load' AS source, zone AS series, file_name, line_no, start_date FROM load_export
    UNION ALL
    SELECT DISTINCT 'price' AS source, market AS series, file_name, line_no, start_date FROM price_export
), parsed AS (
    SELECT source, series, try_strptime(trim(start_date), '%b %-d, %Y %-I:%M %p') AS start_ts FROM lines
)
SELECT source, series, CAST(year(start_ts) AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n_hours, CAST(8760 - count(*) AS BIGINT) AS missing_hours
FROM parsed
WHERE start_ts IS NOT NULL AND NOT (month(start_ts) = 2 AND day(start_ts) = 29)
GROUP BY source, series, year(start_ts)
HAVING count(*) <> 8760
