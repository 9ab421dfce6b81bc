SELECT address_key, string_agg(account_id, ', ' ORDER BY account_id) AS water_accounts
FROM water
WHERE address_key IS NOT NULL
GROUP BY address_key
