-- Each accident's nearest zone among all, and that zone's latest score row at or before the accident.
WITH zones AS (SELECT location_id, latitude AS y, longitude AS x FROM zone_points WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
accidents AS (SELECT DISTINCT ACCIDENT_KEY, ACCIDENT_TIME, Latitude, Longitude FROM accident_records),
distances AS (
    SELECT ACCIDENT_KEY, location_id,
           2 * 6371008.8 * asin(least(1, sqrt(sin(radians(y - Latitude) / 2) ** 2 + cos(radians(Latitude)) * cos(radians(y)) * sin(radians(x - Longitude) / 2) ** 2))) AS d
    FROM accidents JOIN zones ON Latitude IS NOT NULL AND Longitude IS NOT NULL
), placed AS (
    SELECT ACCIDENT_KEY, ACCIDENT_TIME, location_id
    FROM accidents LEFT JOIN (SELECT ACCIDENT_KEY, arg_min(location_id, (d, location_id)) AS location_id FROM distances GROUP BY 1) USING (ACCIDENT_KEY)
), scores AS (
    SELECT PULocationID AS zone, date_trunc('hour', tpep_pickup_datetime + INTERVAL 30 MINUTE) AS demand_time,
           CAST(count(*) FILTER (WHERE trip_distance <> 0 AND trip_distance < 2) + count(*) FILTER (WHERE passenger_count >= 2)
                + count(*) FILTER (WHERE total_amount > 5) AS INT) AS score
    FROM trip_records
    WHERE VendorID IS NOT NULL AND passenger_count IS NOT NULL AND PULocationID IS NOT NULL
      AND trip_distance IS NOT NULL AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
      AND total_amount IS NOT NULL AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%'
    GROUP BY 1, 2
)
SELECT ACCIDENT_KEY, location_id, demand_time, score
FROM placed ASOF LEFT JOIN scores ON location_id = zone AND ACCIDENT_TIME >= demand_time
