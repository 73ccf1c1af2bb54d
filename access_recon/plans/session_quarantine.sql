-- Sessions set aside with the first reason that applies.
WITH s AS (SELECT DISTINCT ON (id) * FROM login_sessions),
known AS (SELECT id FROM hosts UNION SELECT id FROM apps),
r AS (
  SELECT s.id,
         CASE WHEN (CASE WHEN regexp_full_match(s.asset_id, '[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}') THEN replace(s.asset_id, '-', '') ELSE s.asset_id END) NOT IN (SELECT id FROM known) THEN 'unknown_asset'
              WHEN NOT s.is_finished OR s.date_end IS NULL THEN 'unfinished'
              WHEN s.date_end < s.date_start THEN 'negative'
              WHEN date_sub('second', s.date_start, s.date_end) < 1 THEN 'short' END AS reason
  FROM s
)
SELECT id, reason FROM r WHERE reason IS NOT NULL
