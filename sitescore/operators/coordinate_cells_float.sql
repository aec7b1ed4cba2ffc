-- Floating-point cut trunc(x * 10000) / 10000, once and twice, per distinct arrest coordinate pair.
WITH c AS (SELECT DISTINCT Latitude AS latitude, Longitude AS longitude FROM arrest_records),
one AS (
    SELECT latitude, longitude,
           CAST(CAST(trunc(latitude * 10000.0::DOUBLE) AS INT) AS DOUBLE) / 10000.0::DOUBLE AS lat_cut1,
           CAST(CAST(trunc(longitude * 10000.0::DOUBLE) AS INT) AS DOUBLE) / 10000.0::DOUBLE AS lon_cut1
    FROM c
)
SELECT latitude, longitude, lat_cut1, lon_cut1,
       CAST(CAST(trunc(lat_cut1 * 10000.0::DOUBLE) AS INT) AS DOUBLE) / 10000.0::DOUBLE AS lat_cut2,
       CAST(CAST(trunc(lon_cut1 * 10000.0::DOUBLE) AS INT) AS DOUBLE) / 10000.0::DOUBLE AS lon_cut2
FROM one
