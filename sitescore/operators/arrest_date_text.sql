-- Each distinct arrest date text rendered as 'yyyy-MM-dd 00:00:00', or null.
SELECT ARREST_DATE,
       CASE WHEN regexp_full_match(ARREST_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
            THEN strftime(try_strptime(ARREST_DATE, '%m/%d/%Y'), '%Y-%m-%d %H:%M:%S') END AS date_text
FROM (SELECT DISTINCT ARREST_DATE FROM arrest_records)
