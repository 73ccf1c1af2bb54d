-- Host accounts that survive the protocol purge.
WITH 
surviving AS (
  SELECT a.id, a.asset_id, a.systemuser_id, a.name, a.username, a.password, a.private_key, a.public_key
  FROM host_accounts a
  WHERE NOT EXISTS (
    SELECT 1 FROM system_users s, hosts h
    WHERE s.id = a.systemuser_id AND h.id = a.asset_id AND s.login_mode = 'auto'
      AND s.protocol IS NOT NULL AND h.protocols IS NOT NULL AND strpos(h.protocols, s.protocol) = 0)
)
SELECT * FROM surviving
