-- Sorted lists of distances, passengers and amounts per zone-hour.
SELECT PULocationID AS location_id,
       date_trunc('hour', tpep_pickup_datetime + INTERVAL 30 MINUTE) AS event_time,
       list_sort(list(trip_distance)) AS distances, list_sort(list(passenger_count)) AS passengers,
       list_sort(list(total_amount)) AS amounts
    FROM trip_records
    WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL
      AND PULocationID IS NOT NULL AND trip_distance IS NOT NULL AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
      AND total_amount IS NOT NULL AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%'
GROUP BY 1, 2
