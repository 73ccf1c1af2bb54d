-- Distinct usernames of each filter's system users.
WITH 
facc AS (
  SELECT l.filter_id, list_sort(list_distinct(list(s.username) FILTER (WHERE s.username IS NOT NULL))) AS accounts
  FROM (SELECT DISTINCT c.id AS filter_id, unnest(c.systemuser_ids) AS su_id FROM command_filters c) l
  JOIN system_users s ON s.id = l.su_id
  GROUP BY l.filter_id
)
SELECT filter_id, coalesce(accounts, []::VARCHAR[]) AS accounts FROM facc
