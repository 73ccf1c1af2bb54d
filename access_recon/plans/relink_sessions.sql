-- The session log with the upgraded assets and accounts.
WITH
sessions AS (
  SELECT DISTINCT id, replace(asset_id, '-', '') AS owner_id, replace(system_user_id, '-', '') AS su_id FROM login_sessions
),
web AS (
  SELECT id, sha1(from_hex(repeat('0', 32)) || encode('web-asset:' || id)) AS a,
         sha1(from_hex(repeat('0', 32)) || encode('web-account:' || id)) AS c
  FROM apps WHERE category = 'remote_app' AND type = 'chrome'
),
successors AS (
  SELECT h.id AS owner_id, n.id AS asset_id, NULL AS web_account FROM hosts h JOIN new_assets n ON n.id = h.id
  UNION ALL
  SELECT a.id, (SELECT min(n.id) FROM new_assets n WHERE n.org_id = a.org_id
                AND n.name = CASE a.category WHEN 'db' THEN 'DB-' ELSE 'Cloud-' END || a.name), NULL
  FROM apps a WHERE a.category IN ('db', 'cloud')
  UNION ALL
  SELECT id, substr(a, 1, 12) || '5' || substr(a, 14, 3) || translate(substr(a, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(a, 18, 15),
         substr(c, 1, 12) || '5' || substr(c, 14, 3) || translate(substr(c, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(c, 18, 15)
  FROM web
),
logins AS (
  SELECT owner_id, a.systemuser_id AS su_id, arg_min(struct_pack(u := CASE WHEN a.username = '' THEN s.username ELSE a.username END), a.id) AS login
  FROM (SELECT id, asset_id AS owner_id, systemuser_id, username FROM host_accounts
        UNION ALL SELECT id, app_id, systemuser_id, username FROM app_accounts) a
  JOIN system_users s ON s.id = a.systemuser_id GROUP BY ALL
),
named AS (
  SELECT x.id, t.asset_id, t.web_account, CASE WHEN l.login IS NOT NULL THEN l.login.u ELSE s.username END AS username
  FROM sessions x LEFT JOIN successors t USING (owner_id) LEFT JOIN logins l USING (owner_id, su_id)
  LEFT JOIN system_users s ON s.id = x.su_id
),
first_accounts AS (SELECT asset_id, username, min(id) AS id FROM new_accounts WHERE username <> '' GROUP BY ALL)
SELECT n.id, n.asset_id, n.username, coalesce(n.web_account, f.id) AS account_id
FROM named n LEFT JOIN first_accounts f ON f.asset_id = n.asset_id AND f.username = n.username
