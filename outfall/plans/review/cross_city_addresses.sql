SELECT address_key,
       string_agg(DISTINCT city_key, ', ' ORDER BY city_key) FILTER (city_key <> '') AS cities,
       count(DISTINCT nullif(city_key, '')) AS city_count, count(*) AS lot_count,
       (SELECT count(*) FROM sewer_only s WHERE s.address_key = p.address_key) AS sewer_only_count,
       (SELECT count(*) FROM water w WHERE w.address_key = p.address_key) AS water_count
FROM premises p
WHERE address_key IS NOT NULL
GROUP BY address_key
HAVING city_count > 1
