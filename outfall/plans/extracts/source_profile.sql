WITH counts AS (
    SELECT 'accounts' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM accounts
    UNION ALL BY NAME
    SELECT 'service_rates' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM service_rates
    UNION ALL BY NAME
    SELECT 'lots' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM lots
    UNION ALL BY NAME
    SELECT 'winter_averages' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM winter_averages
    UNION ALL BY NAME
    SELECT 'meter_reads' AS table_name, count(*) AS table_rows, count(COLUMNS(*)) FROM meter_reads
)
SELECT table_name, column_name, filled_rows, table_rows
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (table_name, table_rows)) INTO NAME column_name VALUE filled_rows)
