-- A new burst opens where a zone's pickup comes 30 minutes or more after the one before it.
WITH gaps AS (
    SELECT PULocationID AS location_id, tpep_pickup_datetime AS t,
           CASE WHEN t < lag(t) OVER (PARTITION BY PULocationID ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM trip_records WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
), bursts AS (SELECT *, sum(opens) OVER (PARTITION BY location_id ORDER BY t RANGE UNBOUNDED PRECEDING) AS burst FROM gaps)
SELECT location_id, min(t) AS burst_start, max(t) AS burst_end, count(*) AS trips FROM bursts GROUP BY location_id, burst
