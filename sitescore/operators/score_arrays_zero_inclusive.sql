-- Score of each zone-hour with zero and negative distances counted as short.
WITH kept AS (
    SELECT PULocationID AS location_id,
           date_trunc('hour', tpep_pickup_datetime + INTERVAL 30 MINUTE) AS event_time,
           trip_distance AS d, passenger_count AS p, total_amount AS a
    FROM trip_records
    WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL
      AND PULocationID IS NOT NULL AND trip_distance IS NOT NULL AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
      AND total_amount IS NOT NULL AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%'
)
SELECT location_id, event_time,
       CAST(count(*) FILTER (WHERE d < 2) + count(*) FILTER (WHERE p > 1) + count(*) FILTER (WHERE a > 5) AS INT) AS score
FROM kept GROUP BY location_id, event_time
