WITH typed AS (SELECT *, coalesce(billing_type, 'UNCLASSIFIED') AS shown_type FROM bills),
levelled AS (
    SELECT 'DETAIL' AS row_level, billing_cycle AS level_cycle, shown_type AS level_type, * FROM typed
    UNION ALL
    SELECT 'CYCLE', billing_cycle, NULL, * FROM typed
    UNION ALL
    SELECT 'TOTAL', NULL, NULL, * FROM typed
)
SELECT row_level, level_cycle AS billing_cycle, level_type AS billing_type, count(*) AS account_count,
       count(linked_water_accounts) AS with_links, count(billable_consumption) AS with_total,
       sum(billable_consumption)::DECIMAL(28, 4) AS listed_consumption,
       (sum(billable_consumption) FILTER (place = 1))::DECIMAL(28, 4) AS address_consumption
FROM (SELECT *, row_number() OVER (PARTITION BY row_level, level_cycle, address_key, shown_type) AS place FROM levelled)
GROUP BY row_level, level_cycle, level_type
