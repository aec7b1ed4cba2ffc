-- Every distinct arrest grid cell with its number of arrest rows.
SELECT CAST(trunc(CAST(Latitude AS DECIMAL(18,10)) * 10000) AS INT) AS lat_cell,
       CAST(trunc(CAST(Longitude AS DECIMAL(18,10)) * 10000) AS INT) AS lon_cell,
       count(*) AS arrests
FROM arrest_records GROUP BY 1, 2
