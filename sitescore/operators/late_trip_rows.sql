-- Per monthly file: rows, rows before the file's month, rows at or after the next month.
WITH f AS (
    SELECT *, CAST(strptime(regexp_extract(source_file, '([0-9]{4}-[0-9]{2})', 1) || '-01', '%Y-%m-%d') AS TIMESTAMP) AS m0
    FROM trip_records
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE tpep_pickup_datetime < m0) AS late_rows,
       count(*) FILTER (WHERE tpep_pickup_datetime >= m0 + INTERVAL 1 MONTH) AS future_rows,
       min(tpep_pickup_datetime) AS earliest_pickup, max(tpep_pickup_datetime) AS latest_pickup
FROM f GROUP BY source_file
