-- Trips and score by (borough, month), by borough, and overall.
WITH kept AS (
    SELECT PULocationID AS location_id,
           date_trunc('hour', tpep_pickup_datetime + INTERVAL 30 MINUTE) AS event_time,
           trip_distance AS d, passenger_count AS p, total_amount AS a
    FROM trip_records
    WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL
      AND PULocationID IS NOT NULL AND trip_distance IS NOT NULL AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
      AND total_amount IS NOT NULL AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%'
), scores AS (
    SELECT location_id, event_time, CAST(count(*) AS INT) AS count,
           CAST(count(*) FILTER (WHERE d <> 0 AND d < 2) + count(*) FILTER (WHERE p >= 2)
                + count(*) FILTER (WHERE a > 5) AS INT) AS score
    FROM kept GROUP BY location_id, event_time
), rows AS (
    SELECT z.borough, CAST(date_trunc('month', s.event_time) AS DATE) AS month, s.count, s.score
    FROM scores s LEFT JOIN zone_points z ON s.location_id = z.location_id
)
SELECT 0 AS level, borough, month, CAST(sum(count) AS BIGINT) AS trips, CAST(sum(score) AS BIGINT) AS score FROM rows GROUP BY borough, month
UNION ALL
SELECT 1, borough, NULL, CAST(sum(count) AS BIGINT), CAST(sum(score) AS BIGINT) FROM rows GROUP BY borough
UNION ALL
SELECT 2, NULL, NULL, CAST(sum(count) AS BIGINT), CAST(sum(score) AS BIGINT) FROM rows
