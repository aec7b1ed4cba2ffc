-- Every (arrest row, location) pair that shares a grid cell.
WITH zones AS (
    SELECT location_id,
           CAST(trunc(CAST(latitude AS DECIMAL(18,10)) * 10000) AS INT) AS lat_cell,
           CAST(trunc(CAST(longitude AS DECIMAL(18,10)) * 10000) AS INT) AS lon_cell
    FROM zone_points
), points AS (
    SELECT CAST(500 + row_number() OVER (ORDER BY latitude, longitude) AS INT) AS location_id,
           CAST(trunc(CAST(latitude AS DECIMAL(18,10)) * 10000) AS INT) AS lat_cell,
           CAST(trunc(CAST(longitude AS DECIMAL(18,10)) * 10000) AS INT) AS lon_cell
    FROM crime_points
    WHERE longitude IS NOT NULL AND latitude IS NOT NULL
), loc_cells AS (
    SELECT * FROM (SELECT * FROM zones UNION ALL SELECT * FROM points)
    WHERE lat_cell IS NOT NULL AND lon_cell IS NOT NULL
), a AS (
    SELECT ARREST_KEY, Latitude, Longitude,
           CAST(trunc(CAST(Latitude AS DECIMAL(18,10)) * 10000) AS INT) AS lat_cell,
           CAST(trunc(CAST(Longitude AS DECIMAL(18,10)) * 10000) AS INT) AS lon_cell,
           CASE WHEN regexp_full_match(ARREST_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS TIMESTAMP) END AS event_time,
           KY_CD, OFNS_DESC
    FROM arrest_records
), m AS (
    SELECT l.location_id, a.* FROM a JOIN loc_cells l ON a.lat_cell = l.lat_cell AND a.lon_cell = l.lon_cell
)
SELECT ARREST_KEY, location_id, lat_cell, lon_cell FROM m
