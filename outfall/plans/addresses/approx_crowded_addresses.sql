SELECT address_key, count(*) AS account_count
FROM located
WHERE address_key IS NOT NULL
GROUP BY address_key
HAVING count(*) >= greatest(5, (SELECT count(address_key) FROM located) / 2000)
