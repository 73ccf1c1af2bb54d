-- Rows, distinct ids and broken references of the upgraded tables.
SELECT 'new_zones' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids, 0::BIGINT AS dangling FROM new_zones
UNION ALL
SELECT 'new_assets', count(*), count(DISTINCT id),
       count(*) FILTER (WHERE domain_id IS NOT NULL AND domain_id NOT IN (SELECT id FROM new_zones)) FROM new_assets
UNION ALL
SELECT 'new_accounts', count(*), count(DISTINCT id),
       count(*) FILTER (WHERE asset_id NOT IN (SELECT id FROM new_assets)) FROM new_accounts
UNION ALL
SELECT 'new_grants', count(*), count(DISTINCT id),
       count(*) FILTER (WHERE NOT list_has_all((SELECT list(id) FROM new_assets), list_filter(asset_ids, lambda x: x IS NOT NULL)))
FROM new_grants
