-- The level after each instant, arrivals and departures at that instant included, is highest where most scooters are missing.
WITH short AS (SELECT * FROM trip_records WHERE trip_distance::VARCHAR NOT ILIKE '%nan%' AND trip_distance <> 0 AND trip_distance < 2),
moves AS (
  SELECT PULocationID AS location_id, tpep_pickup_datetime AS moment, 1 AS departure, 0 AS arrival FROM short
  UNION ALL SELECT DOLocationID, tpep_dropoff_datetime, 0, 1 FROM short),
levels AS (
  SELECT *, sum(departure - arrival) OVER (PARTITION BY location_id, moment::DATE ORDER BY moment RANGE UNBOUNDED PRECEDING) AS level
  FROM moves WHERE location_id IS NOT NULL AND moment IS NOT NULL)
SELECT location_id, moment::DATE AS day, sum(departure)::BIGINT AS departures, sum(arrival)::BIGINT AS arrivals, greatest(max(level), 0)::BIGINT AS stock_needed
FROM levels GROUP BY ALL
