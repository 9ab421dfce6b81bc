-- Terms shared by the jobs' plain SQL statements.
-- DuckDB upper-cases ß to a single letter, so it is spelled out first wherever text is shown or linked.
WITH
premises AS (
    SELECT *,
           upper(replace(service_address, 'ß', 'SS')) AS address_key,
           upper(replace(city, 'ß', 'SS')) AS city_key,
           nullif(regexp_extract(zip, '^[0-9]{5}'), '') AS zip5,
           CASE unit_type WHEN 'RESIDENTIAL' THEN 'WINTER AVERAGE'
                          WHEN 'NON-RESIDENTIAL' THEN 'MONTHLY FLOW' END AS billing_type
    FROM (
        SELECT lot_no, misc_2 AS category, misc_16,
               trim(trim(street_number, ' ') || ' ' || trim(street_directional, ' ') || ' '
                    || trim(street_name, ' '), ' ') AS service_address,
               trim(city, ' ') AS city, trim(state, ' ') AS state, trim(zip, ' ') AS zip,
               CASE WHEN left(upper(misc_2), 3) IN ('COM', 'IND', 'INS') THEN 'NON-RESIDENTIAL'
                    WHEN upper(misc_2) LIKE '%FAM%' THEN 'RESIDENTIAL' END AS unit_type
        FROM lots
    )
),
account_rows AS (
    SELECT *,
           CASE WHEN length(cust_no::VARCHAR) <= 6 AND length(cust_sequence::VARCHAR) <= 3
                THEN lpad(cust_no::VARCHAR, 6, '0') || '-' || lpad(cust_sequence::VARCHAR, 3, '0') END AS account_id,
           upper(rtrim(acct_status, ' ')) = 'ACTIVE' AS is_active
    FROM accounts
),
located AS (SELECT DISTINCT * FROM account_rows JOIN premises USING (lot_no)),
rate_rows AS (
    SELECT *,
           left(upper(service_code), 2) IN ('SB', 'SF', 'SW') AS is_sewer,
           left(upper(service_code), 2) IN ('WF', 'WB', 'WA') AS is_water
    FROM service_rates
),
open_rows AS (
    SELECT *
    FROM account_rows JOIN rate_rows USING (cust_no, cust_sequence) JOIN premises USING (lot_no)
    WHERE is_active AND billing_cycle IN (4, 5, 6) AND rate_final_date IS NULL
),
sewer_rows AS (SELECT * FROM open_rows WHERE is_sewer),
all_water_rows AS (SELECT * FROM open_rows WHERE is_water AND upper(misc_16) NOT LIKE 'IRR%'),
water_rows AS (SELECT * FROM all_water_rows WHERE account_id IS NOT NULL),
water AS (SELECT DISTINCT * EXCLUDE (service_code) FROM water_rows),
sewer AS (
    SELECT DISTINCT * EXCLUDE (service_code),
           (SELECT w.account_id FROM water w WHERE w.account_id = s.account_id) AS own_water_account
    FROM sewer_rows s
),
sewer_only AS (SELECT * FROM sewer WHERE own_water_account IS NULL),
latest_rows AS (
    SELECT *
    FROM meter_reads r
    WHERE read_dt = (SELECT max(read_dt) FROM meter_reads m
                     WHERE m.cust_no = r.cust_no AND m.cust_sequence = r.cust_sequence)
),
latest AS (SELECT DISTINCT * EXCLUDE (ub_meter_con_id) FROM latest_rows),
amounts AS (
    SELECT cust_no, cust_sequence, 'MONTHLY FLOW' AS measure, consumption AS amount FROM latest
    UNION ALL
    SELECT cust_no, cust_sequence, 'WINTER AVERAGE', winter_average FROM winter_averages
),
listed AS (
    SELECT *,
           CASE WHEN own_water_account IS NULL THEN 'Y' ELSE 'N' END AS sewer_only,
           coalesce(own_water_account,
                    (SELECT string_agg(w.account_id, ', ' ORDER BY w.account_id)
                     FROM water w WHERE w.address_key = s.address_key)) AS linked_water_accounts
    FROM sewer s
),
bills AS (
    SELECT *,
           (SELECT sum(amount) FROM water_rows w JOIN amounts USING (cust_no, cust_sequence)
            WHERE w.address_key = s.address_key AND measure = s.billing_type)::DECIMAL(28, 4) AS billable_consumption
    FROM listed s
    WHERE own_water_account IS NULL
),
sewer_codes AS (SELECT DISTINCT cust_no, cust_sequence, service_code FROM sewer_rows),
report AS (
    SELECT DISTINCT account_id, billing_cycle, category, service_address, city, state, zip, service_code, unit_type,
           own_water_account, sewer_only, billing_type, linked_water_accounts, billable_consumption
    FROM bills JOIN sewer_codes USING (cust_no, cust_sequence)
),
year_values AS (
    SELECT DISTINCT address_key, winter_average
    FROM water JOIN winter_averages USING (cust_no, cust_sequence)
    WHERE year(effective_date) = 2024
),
own_bills AS (
    SELECT DISTINCT s.*, coalesce(v.winter_average, l.consumption)::DECIMAL(28, 4) AS billable_consumption
    FROM listed s
    LEFT JOIN year_values v ON s.billing_type = 'WINTER AVERAGE' AND v.address_key = s.address_key
    LEFT JOIN latest l ON s.billing_type = 'MONTHLY FLOW'
                      AND l.cust_no = s.cust_no AND l.cust_sequence = s.cust_sequence
    WHERE own_water_account IS NOT NULL
),
monthly AS (
    SELECT cust_no, cust_sequence, reading_year, reading_period,
           reading_year::BIGINT * 12 + reading_period - 1 AS month_no,
           sum(consumption)::DECIMAL(28, 4) AS monthly_use, count(*) AS read_count,
           count(DISTINCT ub_meter_con_id) AS meter_count, max(read_dt) AS last_read_dt
    FROM (SELECT DISTINCT * FROM meter_reads)
    WHERE cust_no IS NOT NULL AND cust_sequence IS NOT NULL AND reading_year IS NOT NULL
      AND consumption IS NOT NULL AND reading_period BETWEEN 1 AND 12
    GROUP BY ALL
),
street_words AS (
    SELECT lot_no, unnest(words) AS spelling, generate_subscripts(words, 1) AS place
    FROM (SELECT lot_no,
                 regexp_split_to_array(
                     upper(replace(concat_ws(' ', street_number, street_directional, street_name), 'ß', 'SS')),
                     '[ .,\t\n\r\x{A0}]') AS words
          FROM lots)
),
standard AS (
    SELECT lot_no,
           (SELECT string_agg(coalesce(standard_word, spelling), ' ' ORDER BY place)
            FROM street_words w LEFT JOIN address_words USING (spelling)
            WHERE w.lot_no = p.lot_no AND spelling <> '') AS standard_address,
           nullif(trim(regexp_replace(city_key, '[ .,\t\n\r\x{A0}]+', ' ', 'g'), ' '), '') AS standard_city,
           zip5
    FROM premises p
),
spellings AS (
    SELECT zip5, standard_address, count(*) AS lot_count
    FROM standard
    WHERE zip5 IS NOT NULL AND standard_address IS NOT NULL
    GROUP BY ALL
),
upload_fields AS (
    SELECT *, list_transform(string_split(raw_line, ','), lambda field: trim(field, ' ')) AS f FROM read_uploads
),
upload_times AS (
    SELECT *,
           CASE WHEN regexp_full_match(f[6], '\d\d/\d\d/\d{4}( ([01]\d|2[0-3]):[0-5]\d)?') AND f[6][7:10] <> '0000'
                THEN try_strptime(f[6], ['%m/%d/%Y %H:%M', '%m/%d/%Y']) END AS read_dt
    FROM upload_fields
),
judged AS (
    SELECT *,
           CASE WHEN coalesce(trim(raw_line, ' '), '') = '' THEN 'BLANK'
                WHEN lower(f[1]) = 'cust_no' THEN 'HEADER'
                WHEN len(f) <> 7 THEN 'FIELD_COUNT'
                WHEN NOT (regexp_full_match(f[1], '\d{1,18}') AND regexp_full_match(f[2], '\d{1,18}')
                          AND regexp_full_match(f[3], '-?\d{1,14}(\.\d{1,4})?')
                          AND regexp_full_match(f[4], '\d{1,2}') AND TRY_CAST(f[4] AS INT) BETWEEN 1 AND 12
                          AND regexp_full_match(f[5], '\d{4}') AND regexp_full_match(f[7], '\d{1,18}'))
                     THEN 'BAD_NUMBER'
                WHEN read_dt IS NULL THEN 'BAD_DATE'
                WHEN NOT EXISTS (FROM accounts WHERE cust_no = TRY_CAST(f[1] AS BIGINT)
                                                 AND cust_sequence = TRY_CAST(f[2] AS BIGINT)) THEN 'UNKNOWN_ACCOUNT'
                ELSE 'OK' END AS status
    FROM upload_times
),
uploaded AS (
    SELECT line_id, received_at,
           TRY_CAST(f[1] AS BIGINT) AS cust_no, TRY_CAST(f[2] AS BIGINT) AS cust_sequence,
           TRY_CAST(f[3] AS DECIMAL(18, 4)) AS consumption, TRY_CAST(f[4] AS INT) AS reading_period,
           TRY_CAST(f[5] AS INT) AS reading_year, read_dt, TRY_CAST(f[7] AS BIGINT) AS ub_meter_con_id
    FROM judged
    WHERE status = 'OK'
),
winning_uploads AS (
    SELECT * EXCLUDE (line_id, received_at)
    FROM uploaded
    QUALIFY row_number() OVER (PARTITION BY cust_no, cust_sequence, ub_meter_con_id, read_dt
                               ORDER BY received_at DESC, line_id DESC) = 1
),
merged_reads AS (
    SELECT *, 'KEPT' AS origin
    FROM meter_reads ANTI JOIN winning_uploads USING (cust_no, cust_sequence, ub_meter_con_id, read_dt)
    UNION ALL
    SELECT *, 'UPDATED'
    FROM winning_uploads SEMI JOIN meter_reads USING (cust_no, cust_sequence, ub_meter_con_id, read_dt)
    UNION ALL
    SELECT *, 'INSERTED'
    FROM winning_uploads ANTI JOIN meter_reads USING (cust_no, cust_sequence, ub_meter_con_id, read_dt)
),
deciding_changes AS (
    SELECT *
    FROM account_changes
    QUALIFY row_number() OVER (PARTITION BY cust_no, cust_sequence ORDER BY changed_at DESC, change_id DESC) = 1
),
merged_accounts AS (
    SELECT cust_no, cust_sequence, lot_no, billing_cycle, acct_status, change_id AS last_change_id
    FROM deciding_changes
    WHERE change_type <> 'D'
    UNION
    SELECT *, NULL FROM accounts ANTI JOIN deciding_changes USING (cust_no, cust_sequence)
)
