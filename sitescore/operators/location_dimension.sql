-- Zones with grid-cut coordinates plus crime points numbered from 501 by latitude, then longitude.
WITH zones AS (
    SELECT location_id, borough AS detail,
           CAST(CAST(trunc(CAST(longitude AS DECIMAL(18,10)) * 10000) AS INT) AS DOUBLE) / CAST(10000 AS DOUBLE) AS longitude,
           CAST(CAST(trunc(CAST(latitude AS DECIMAL(18,10)) * 10000) AS INT) AS DOUBLE) / CAST(10000 AS DOUBLE) AS latitude
    FROM zone_points
), points AS (
    SELECT CAST(500 + row_number() OVER (ORDER BY latitude, longitude) AS INT) AS location_id,
           'location name' AS detail, longitude, latitude
    FROM crime_points
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
)
SELECT location_id, detail, longitude, latitude,
       CASE WHEN longitude IS NOT NULL AND latitude IS NOT NULL THEN 4326 END AS srid
FROM (SELECT * FROM zones UNION ALL SELECT * FROM points)
