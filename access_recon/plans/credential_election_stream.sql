-- Final elected credentials with streamed usage.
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


surviving AS (
  SELECT a.id, a.asset_id, a.systemuser_id, a.name, a.username, a.password, a.private_key, a.public_key
  FROM host_accounts a
  WHERE NOT EXISTS (
    SELECT 1 FROM system_users s, hosts h
    WHERE s.id = a.systemuser_id AND h.id = a.asset_id AND s.login_mode = 'auto'
      AND s.protocol IS NOT NULL AND h.protocols IS NOT NULL AND strpos(h.protocols, s.protocol) = 0)
),
elect_src AS (
  SELECT 'host' AS kind, id, asset_id AS owner_id, systemuser_id, name, username, password, private_key, public_key
  FROM surviving
  UNION ALL
  SELECT 'app' AS kind, id, app_id AS owner_id, systemuser_id, name, username, password, private_key, public_key
  FROM app_accounts WHERE app_id IN (SELECT id FROM apps WHERE category IN ('db', 'cloud'))
),

cand AS (
  SELECT a.kind, a.id, a.owner_id AS asset_id, a.systemuser_id,
         coalesce(CASE WHEN a.name = '' THEN s.name ELSE a.name END, '') AS name,
         coalesce(CASE WHEN a.username = '' THEN s.username ELSE a.username END, '') AS username,
         coalesce(a.password, s.password, '') AS password,
         coalesce(CASE WHEN a.private_key = '' THEN s.private_key ELSE a.private_key END, '') AS private_key,
         coalesce(CASE WHEN a.public_key = '' THEN s.public_key ELSE a.public_key END, '') AS public_key,
         u.connections, u.duration, u.last_connect_time, coalesce(s.comment, '') AS comment
  FROM elect_src a JOIN system_users s ON s.id = a.systemuser_id
  JOIN usage u ON u.asset_id = a.owner_id AND u.systemuser_id = a.systemuser_id
),

groups AS (
  SELECT kind, asset_id, username, count(*) AS n,
         list_reduce(list(struct_pack(id := id, c := connections, d := duration, p := password,
                                      k := private_key, u := public_key) ORDER BY id),
                     lambda b, e: CASE WHEN e.c > b.c OR e.d > b.d THEN e ELSE b END) AS w
  FROM cand GROUP BY ALL
),
winners AS (
  SELECT kind, asset_id, username, w.id AS id, w.p AS password, w.k AS private_key, w.u AS public_key,
         w.c AS connections, w.d AS duration, n
  FROM groups
)
SELECT kind, asset_id, username, id, connections, duration FROM winners
