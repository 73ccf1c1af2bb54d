-- Accounts whose owner or system user is missing.
WITH 
accts AS (
  SELECT 'host' AS kind, id, asset_id AS owner_id, systemuser_id, name, username, password, private_key, public_key FROM host_accounts
  UNION ALL
  SELECT 'app' AS kind, id, app_id AS owner_id, systemuser_id, name, username, password, private_key, public_key FROM app_accounts
)
SELECT kind, id, owner_id, systemuser_id, missing_owner, missing_systemuser FROM (
  SELECT a.kind, a.id, a.owner_id, a.systemuser_id,
         NOT ((a.kind = 'host' AND a.owner_id IN (SELECT id FROM hosts)) OR (a.kind = 'app' AND a.owner_id IN (SELECT id FROM apps))) AS missing_owner,
         a.systemuser_id NOT IN (SELECT id FROM system_users) AS missing_systemuser
  FROM accts a) x
WHERE missing_owner OR missing_systemuser
