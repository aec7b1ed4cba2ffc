-- Every trip with its scored columns, file and completeness status.
SELECT VendorID, tpep_pickup_datetime, passenger_count, trip_distance, PULocationID, total_amount, source_file,
       CASE WHEN VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND passenger_count IS NOT NULL
             AND PULocationID IS NOT NULL AND trip_distance IS NOT NULL AND lower(CAST(trip_distance AS VARCHAR)) NOT LIKE '%nan%'
             AND total_amount IS NOT NULL AND lower(CAST(total_amount AS VARCHAR)) NOT LIKE '%nan%' THEN 'ok' ELSE 'incomplete' END AS status
FROM trip_records
