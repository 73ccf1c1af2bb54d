-- Session totals per portal user.
WITH s AS (
  SELECT DISTINCT id, (CASE WHEN regexp_full_match(user_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN replace(user_id, '-', '') ELSE user_id END) AS user_id, (CASE WHEN regexp_full_match(asset_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN replace(asset_id, '-', '') ELSE asset_id END) AS asset_id, date_start,
         date_sub('second', date_start, date_end) AS secs
  FROM login_sessions WHERE is_finished AND date_end IS NOT NULL
),
per_user AS (
  SELECT user_id, count(*)::BIGINT AS sessions, sum(secs)::BIGINT AS duration,
         count(DISTINCT asset_id)::BIGINT AS assets, max(date_start) AS last_start
  FROM s WHERE secs >= 1 GROUP BY user_id
)
SELECT p.user_id, u.name, p.sessions, p.duration, p.assets, p.last_start
FROM per_user p LEFT JOIN portal_users u ON u.id = p.user_id
