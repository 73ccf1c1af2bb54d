-- Per (owner, system user) with a failed session: sessions, failures, latest failed start.
WITH
s AS (
  SELECT DISTINCT ON (id) id, asset_id, system_user_id, is_success, date_start
  FROM login_sessions
)
SELECT (CASE WHEN regexp_full_match(asset_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN replace(asset_id, '-', '') ELSE asset_id END) AS asset_id,
       (CASE WHEN regexp_full_match(system_user_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN replace(system_user_id, '-', '') ELSE system_user_id END) AS systemuser_id,
       count(*)::BIGINT AS sessions,
       count(*) FILTER (WHERE NOT is_success)::BIGINT AS failures,
       max(date_start) FILTER (WHERE NOT is_success) AS last_failure_start
FROM s
GROUP BY ALL
HAVING count(*) FILTER (WHERE NOT is_success) > 0
