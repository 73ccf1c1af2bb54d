-- Effective usernames held by several accounts of one owner.
WITH 
accts AS (
  SELECT 'host' AS kind, id, asset_id AS owner_id, systemuser_id, name, username, password, private_key, public_key FROM host_accounts
  UNION ALL
  SELECT 'app' AS kind, id, app_id AS owner_id, systemuser_id, name, username, password, private_key, public_key FROM app_accounts
)
SELECT kind, asset_id, username, count(*)::BIGINT AS n FROM (
  SELECT a.kind, a.owner_id AS asset_id, CASE WHEN a.username = '' THEN s.username ELSE a.username END AS username
  FROM accts a JOIN system_users s ON s.id = a.systemuser_id) x
WHERE username IS NOT NULL AND username <> ''
GROUP BY ALL HAVING count(*) > 1
