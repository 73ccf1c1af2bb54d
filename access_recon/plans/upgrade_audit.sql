-- Hosts, apps and logins that the schema upgrade lost or changed.
WITH
old AS (
  SELECT 'host' AS kind, h.id, h.id AS new_id, h.hostname AS name, h.org_id AS org, h.is_active::VARCHAR AS active,
         h.ip AS address, z.name AS zone
  FROM hosts h LEFT JOIN net_domains z ON z.id = h.domain_id
  UNION ALL
  SELECT 'app', a.id,
         (SELECT min(n.id) FROM new_assets n WHERE n.org_id = a.org_id
          AND n.name = CASE a.category WHEN 'db' THEN 'DB-' ELSE 'Cloud-' END || a.name),
         a.name, NULL, NULL,
         CASE WHEN json_valid(a.attrs) THEN
           json_extract_string(a.attrs, CASE a.category WHEN 'db' THEN '$.host' ELSE '$.cluster' END) END, z.name
  FROM apps a LEFT JOIN net_domains z ON z.id = a.domain_id WHERE a.category IN ('db', 'cloud')
),
pairs AS (
  SELECT o.*, n.id AS found, n.name AS new_name, n.org_id AS new_org, n.is_active::VARCHAR AS new_active,
         n.address AS new_address, z.name AS new_zone
  FROM old o LEFT JOIN new_assets n ON n.id = o.new_id LEFT JOIN new_zones z ON z.id = n.domain_id
),
surviving AS (
  SELECT 'host' AS kind, a.asset_id AS id, a.systemuser_id, a.username FROM host_accounts a
  WHERE NOT EXISTS (FROM system_users s, hosts h WHERE s.id = a.systemuser_id AND h.id = a.asset_id
                    AND s.login_mode = 'auto' AND strpos(h.protocols, s.protocol) = 0)
  UNION ALL SELECT 'app', app_id, systemuser_id, username FROM app_accounts
),
logins AS (
  SELECT DISTINCT a.kind, a.id, CASE WHEN a.username = '' THEN s.username ELSE a.username END AS username
  FROM surviving a JOIN system_users s ON s.id = a.systemuser_id
),
issues AS (
  SELECT kind, id, 'missing' AS issue, name AS old_value, '' AS new_value FROM pairs WHERE found IS NULL
  UNION ALL SELECT kind, id, 'name', name, new_name FROM pairs WHERE found IS NOT NULL AND kind = 'host'
  UNION ALL SELECT kind, id, 'org', org, new_org FROM pairs WHERE found IS NOT NULL AND kind = 'host'
  UNION ALL SELECT kind, id, 'active', active, new_active FROM pairs WHERE found IS NOT NULL AND kind = 'host'
  UNION ALL SELECT kind, id, 'address', address, new_address FROM pairs WHERE found IS NOT NULL
  UNION ALL SELECT kind, id, 'zone', zone, new_zone FROM pairs WHERE found IS NOT NULL
  UNION ALL SELECT kind, id, 'login', username, '' FROM logins l JOIN pairs p USING (kind, id)
  WHERE found IS NOT NULL AND username <> ''
    AND NOT EXISTS (FROM new_accounts n WHERE n.asset_id = p.found AND n.username = l.username)
)
SELECT kind, id, issue, coalesce(old_value, '') AS old_value, coalesce(new_value, '') AS new_value
FROM issues WHERE issue = 'missing' OR coalesce(old_value, '') <> coalesce(new_value, '')
