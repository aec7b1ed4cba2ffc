-- Each distinct arrest date text with midnight of the date it names, or null.
SELECT ARREST_DATE,
       CASE WHEN regexp_full_match(ARREST_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN CAST(try_strptime(ARREST_DATE, '%m/%d/%Y') AS TIMESTAMP) END AS event_time
FROM (SELECT DISTINCT ARREST_DATE FROM arrest_records)
