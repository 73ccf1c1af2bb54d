-- JSON scope selectors of each filter.
WITH 
facc AS (
  SELECT l.filter_id, list_sort(list_distinct(list(s.username) FILTER (WHERE s.username IS NOT NULL))) AS accounts
  FROM (SELECT DISTINCT c.id AS filter_id, unnest(c.systemuser_ids) AS su_id FROM command_filters c) l
  JOIN system_users s ON s.id = l.su_id
  GROUP BY l.filter_id
),

sel AS (
  SELECT c.id,
         replace(replace(replace(replace(replace(to_json(list_concat(['@SPEC'], coalesce(f.accounts, []::VARCHAR[]))), '<', '\u003c'), '>', '\u003e'), '&', '\u0026'), chr(8232), '\u2028'), chr(8233), '\u2029') AS accounts,
         (CASE WHEN len(c.asset_ids) = 0 THEN '{"type":"ids"}' ELSE replace(replace(replace(replace(replace('{"type":"ids","ids":' || to_json(list_sort(c.asset_ids)) || '}', '<', '\u003c'), '>', '\u003e'), '&', '\u0026'), chr(8232), '\u2028'), chr(8233), '\u2029') END) AS assets,
         (CASE WHEN len(c.user_ids) = 0 THEN '{"type":"ids"}' ELSE replace(replace(replace(replace(replace('{"type":"ids","ids":' || to_json(list_sort(c.user_ids)) || '}', '<', '\u003c'), '>', '\u003e'), '&', '\u0026'), chr(8232), '\u2028'), chr(8233), '\u2029') END) AS users
  FROM command_filters c LEFT JOIN facc f ON f.filter_id = c.id
)
SELECT * FROM sel
