-- Crime points with both coordinates, numbered from 501 by latitude, then longitude.
SELECT CAST(500 + row_number() OVER (ORDER BY latitude, longitude) AS INT) AS location_id, longitude, latitude
FROM crime_points
WHERE longitude IS NOT NULL AND latitude IS NOT NULL
