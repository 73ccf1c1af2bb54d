-- Per (owner, system user): countable sessions, whole seconds, latest start.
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
)
SELECT * FROM usage
