-- Every trip with the nearest hour of its pickup.
SELECT tpep_pickup_datetime, date_trunc('hour', tpep_pickup_datetime + INTERVAL 30 MINUTE) AS event_time
FROM trip_records
