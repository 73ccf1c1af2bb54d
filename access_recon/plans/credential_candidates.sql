-- Accounts with usage, with effective values.
WITH 
usage AS (
  SELECT (CASE WHEN regexp_full_match(asset_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN replace(asset_id, '-', '') ELSE asset_id END) AS asset_id, (CASE WHEN regexp_full_match(system_user_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN replace(system_user_id, '-', '') ELSE system_user_id END) AS systemuser_id,
         count(*)::BIGINT AS connections, sum(secs)::BIGINT AS duration,
         max(date_start) AS last_connect_time
  FROM (SELECT DISTINCT ON (id) id, asset_id, system_user_id, date_start,
               date_sub('second', date_start, date_end) AS secs
        FROM login_sessions
        WHERE is_finished AND date_end IS NOT NULL) s
  WHERE secs >= 1
  GROUP BY ALL
),

accts AS (
  SELECT 'host' AS kind, id, asset_id AS owner_id, systemuser_id, name, username, password, private_key, public_key FROM host_accounts
  UNION ALL
  SELECT 'app' AS kind, id, app_id AS owner_id, systemuser_id, name, username, password, private_key, public_key FROM app_accounts
),

cand AS (
  SELECT a.kind, a.id, a.owner_id AS asset_id, a.systemuser_id,
         coalesce(CASE WHEN a.name = '' THEN s.name ELSE a.name END, '') AS name,
         coalesce(CASE WHEN a.username = '' THEN s.username ELSE a.username END, '') AS username,
         coalesce(a.password, s.password, '') AS password,
         coalesce(CASE WHEN a.private_key = '' THEN s.private_key ELSE a.private_key END, '') AS private_key,
         coalesce(CASE WHEN a.public_key = '' THEN s.public_key ELSE a.public_key END, '') AS public_key,
         u.connections, u.duration, u.last_connect_time, coalesce(s.comment, '') AS comment
  FROM accts a JOIN system_users s ON s.id = a.systemuser_id
  JOIN usage u ON u.asset_id = a.owner_id AND u.systemuser_id = a.systemuser_id
)
SELECT * FROM cand
