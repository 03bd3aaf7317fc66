-- Lines of each hourly export file whose time is earlier than that of the
-- line before it in line order; unparsable dates are left out.
WITH lines AS (
    SELECT DISTINCT file_name, line_no, start_date FROM gen_export
    UNION
    SELECT DISTINCT file_name, line_no, start_date FROM load_export
    UNION
    SELECT DISTINCT file_name, line_no, start_date FROM price_export
), ordered AS (
    SELECT file_name, line_no,
           try_strptime(trim(start_date), '%b %-d, %Y %-I:%M %p') AS start_ts,
           lag(line_no) OVER (PARTITION BY file_name ORDER BY line_no) AS prev_line_no,
           lag(try_strptime(trim(start_date), '%b %-d, %Y %-I:%M %p'))
               OVER (PARTITION BY file_name ORDER BY line_no) AS prev_start_ts
    FROM lines
)
SELECT file_name, line_no, start_ts, prev_line_no, prev_start_ts
FROM ordered
WHERE start_ts < prev_start_ts
