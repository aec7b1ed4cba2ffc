-- The 3 highest-scoring hours per zone (ties: higher count, then earlier hour).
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
)
SELECT location_id, rank, event_time, score, count FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY location_id ORDER BY score DESC, count DESC, event_time) AS INT) AS rank
    FROM scores
) WHERE rank <= 3
