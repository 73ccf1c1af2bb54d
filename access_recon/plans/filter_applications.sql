-- Linked applications of each command filter.
WITH 
fapps AS (
  SELECT f.filter_id, f.id, coalesce(a.name, '') AS name,
         coalesce(CASE WHEN a.category = 'db' THEN coalesce(CASE WHEN json_valid(a.attrs) THEN json_extract_string(a.attrs, '$.host') END, '') ELSE coalesce(CASE WHEN json_valid(a.attrs) THEN json_extract_string(a.attrs, '$.cluster') END, '') END, '') AS address,
         coalesce(a.category, '') AS category, coalesce(a.type, '') AS type
  FROM (SELECT DISTINCT c.id AS filter_id, unnest(c.application_ids) AS id FROM command_filters c) f
  LEFT JOIN apps a ON a.id = f.id
)
SELECT * FROM fapps
