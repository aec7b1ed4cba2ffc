-- One row per arrest record key (repeats of a key are whole-row copies).
SELECT DISTINCT * FROM arrest_records
