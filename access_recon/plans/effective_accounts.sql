-- Accounts with secrets inherited on NULL from their system user.
WITH 
accts AS (
  SELECT 'host' AS kind, id, asset_id AS owner_id, systemuser_id, name, username, password, private_key, public_key FROM host_accounts
  UNION ALL
  SELECT 'app' AS kind, id, app_id AS owner_id, systemuser_id, name, username, password, private_key, public_key FROM app_accounts
)
SELECT a.kind, a.id, a.owner_id AS asset_id, a.systemuser_id, a.name, a.username,
       coalesce(a.password, s.password, '') AS password,
       coalesce(a.private_key, s.private_key, '') AS private_key,
       coalesce(a.public_key, s.public_key, '') AS public_key
FROM accts a JOIN system_users s ON s.id = a.systemuser_id
