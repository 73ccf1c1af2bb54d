-- Effective passwords held by accounts of more than one owner, each named by its first account.
WITH
accts AS (
  SELECT 'host' AS kind, id, asset_id AS owner_id, systemuser_id, password FROM host_accounts
  UNION ALL
  SELECT 'app' AS kind, id, app_id AS owner_id, systemuser_id, password FROM app_accounts
),
held AS (
  SELECT coalesce(a.password, s.password) AS password, a.kind || ':' || a.id AS account,
         a.kind || ':' || a.owner_id AS owner, a.systemuser_id
  FROM accts a JOIN system_users s ON s.id = a.systemuser_id
  WHERE coalesce(a.password, s.password, '') <> ''
)
SELECT min(account) AS first_account, count(*)::BIGINT AS accounts, count(DISTINCT owner)::BIGINT AS owners,
       count(DISTINCT systemuser_id)::BIGINT AS system_users
FROM held
GROUP BY password
HAVING count(DISTINCT owner) > 1
