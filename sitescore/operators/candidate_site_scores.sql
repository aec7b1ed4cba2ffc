-- Every distance is calculated: from each location to all zones, arrests and accidents.
WITH zones AS (
    SELECT location_id, CAST(trunc(CAST(latitude AS DECIMAL(18,10)) * 10000) AS DOUBLE) / 10000 AS lat,
           CAST(trunc(CAST(longitude AS DECIMAL(18,10)) * 10000) AS DOUBLE) / 10000 AS lon
    FROM zone_points
), located AS (
    SELECT * FROM zones
    UNION ALL
    SELECT CAST(500 + row_number() OVER (ORDER BY latitude, longitude) AS INT), latitude, longitude
    FROM crime_points WHERE longitude IS NOT NULL AND latitude IS NOT NULL
), demand AS (
    SELECT PULocationID AS zone, count(*) FILTER (WHERE trip_distance <> 0 AND trip_distance < 2) + count(*) FILTER (WHERE passenger_count >= 2)
           + count(*) FILTER (WHERE total_amount > 5) AS demand
    FROM trip_records
    WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL AND PULocationID IS NOT NULL
      AND trip_distance IS NOT NULL AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
      AND total_amount IS NOT NULL AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%'
    GROUP BY 1
), nearest AS (
    SELECT l.location_id, arg_min(z.location_id, (2 * 6371008.8 * asin(least(1, sqrt(sin(radians(z.lat - l.lat) / 2) ** 2 + cos(radians(l.lat)) * cos(radians(z.lat)) * sin(radians(z.lon - l.lon) / 2) ** 2))), z.location_id)) AS nearest_zone
    FROM located l JOIN zones z ON l.lat IS NOT NULL AND l.lon IS NOT NULL AND z.lat IS NOT NULL AND z.lon IS NOT NULL GROUP BY 1
), arrests AS (
    SELECT l.location_id, count(*) AS n FROM located l JOIN arrest_records a ON 2 * 6371008.8 * asin(least(1, sqrt(sin(radians(a.Latitude - l.lat) / 2) ** 2 + cos(radians(l.lat)) * cos(radians(a.Latitude)) * sin(radians(a.Longitude - l.lon) / 2) ** 2))) <= 500 GROUP BY 1
), accidents AS (
    SELECT l.location_id, count(*) AS n FROM located l JOIN accident_records a ON 2 * 6371008.8 * asin(least(1, sqrt(sin(radians(a.Latitude - l.lat) / 2) ** 2 + cos(radians(l.lat)) * cos(radians(a.Latitude)) * sin(radians(a.Longitude - l.lon) / 2) ** 2))) <= 500 GROUP BY 1
)
SELECT l.location_id, nearest_zone, CASE WHEN nearest_zone IS NOT NULL THEN coalesce(demand, 0) END AS demand,
       CASE WHEN nearest_zone IS NOT NULL THEN coalesce(a.n, 0) END AS arrests, CASE WHEN nearest_zone IS NOT NULL THEN coalesce(c.n, 0) END AS accidents
FROM located l LEFT JOIN nearest USING (location_id) LEFT JOIN demand ON zone = nearest_zone
LEFT JOIN arrests a USING (location_id) LEFT JOIN accidents c USING (location_id)
