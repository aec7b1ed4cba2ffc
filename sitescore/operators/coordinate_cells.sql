-- Exact grid cell of each distinct arrest coordinate pair.
SELECT latitude, longitude,
       CAST(trunc(CAST(latitude AS DECIMAL(18,10)) * 10000) AS INT) AS lat_cell,
       CAST(trunc(CAST(longitude AS DECIMAL(18,10)) * 10000) AS INT) AS lon_cell
FROM (SELECT DISTINCT Latitude AS latitude, Longitude AS longitude FROM arrest_records)
