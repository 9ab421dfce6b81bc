WITH states AS (
    SELECT cust_no, cust_sequence, NULL::TIMESTAMP AS valid_from,
           struct_pack(lot_no, billing_cycle, acct_status) AS held
    FROM accounts
    UNION
    SELECT cust_no, cust_sequence, changed_at,
           CASE WHEN change_type <> 'D' THEN struct_pack(lot_no, billing_cycle, acct_status) END
    FROM account_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY cust_no, cust_sequence, changed_at)
),
starts AS (
    SELECT *
    FROM states
    QUALIFY held IS DISTINCT FROM lag(held) OVER (PARTITION BY cust_no, cust_sequence ORDER BY valid_from NULLS FIRST)
),
spans AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY cust_no, cust_sequence ORDER BY valid_from NULLS FIRST) AS valid_to
    FROM starts
),
served AS (
    SELECT cust_no, cust_sequence, address_key,
           CASE WHEN length(cust_no::VARCHAR) <= 6 AND length(cust_sequence::VARCHAR) <= 3
                THEN lpad(cust_no::VARCHAR, 6, '0') || '-' || lpad(cust_sequence::VARCHAR, 3, '0') END AS account_id,
           coalesce(valid_from, '-infinity') AS since, coalesce(valid_to, 'infinity') AS until,
           bool_or(is_sewer) AS has_sewer, bool_or(is_water AND upper(misc_16) NOT LIKE 'IRR%') AS has_water
    FROM spans JOIN rate_rows USING (cust_no, cust_sequence) JOIN premises ON lot_no = held.lot_no
    WHERE upper(rtrim(held.acct_status, ' ')) = 'ACTIVE' AND held.billing_cycle IN (4, 5, 6) AND rate_final_date IS NULL
    GROUP BY ALL
),
pieces AS (
    SELECT s.cust_no, s.cust_sequence, w.account_id AS water_account_id, address_key,
           greatest(s.since, w.since) AS since, least(s.until, w.until) AS until
    FROM served s JOIN served w USING (address_key)
    WHERE s.has_sewer AND (s.account_id IS NULL OR s.has_water IS NOT TRUE) AND w.has_water
      AND w.account_id IS NOT NULL AND s.since < w.until AND w.since < s.until
),
breaks AS (
    SELECT *, since IS DISTINCT FROM lag(until) OVER pair OR address_key <> lag(address_key) OVER pair AS is_break
    FROM pieces
    WINDOW pair AS (PARTITION BY cust_no, cust_sequence, water_account_id ORDER BY since)
),
numbered AS (
    SELECT *, count_if(is_break) OVER (PARTITION BY cust_no, cust_sequence, water_account_id ORDER BY since) AS span_no
    FROM breaks
)
SELECT cust_no, cust_sequence, water_account_id, span_no::INT AS span_no, address_key,
       nullif(min(since), '-infinity') AS valid_from, nullif(max(until), 'infinity') AS valid_to
FROM numbered
GROUP BY ALL
