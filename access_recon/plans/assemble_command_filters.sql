-- The nested command filter snapshot.
WITH 
fapps AS (
  SELECT f.filter_id, f.id, coalesce(a.name, '') AS name,
         coalesce(CASE WHEN a.category = 'db' THEN coalesce(CASE WHEN json_valid(a.attrs) THEN json_extract_string(a.attrs, '$.host') END, '') ELSE coalesce(CASE WHEN json_valid(a.attrs) THEN json_extract_string(a.attrs, '$.cluster') END, '') END, '') AS address,
         coalesce(a.category, '') AS category, coalesce(a.type, '') AS type
  FROM (SELECT DISTINCT c.id AS filter_id, unnest(c.application_ids) AS id FROM command_filters c) f
  LEFT JOIN apps a ON a.id = f.id
),

facc AS (
  SELECT l.filter_id, list_sort(list_distinct(list(s.username) FILTER (WHERE s.username IS NOT NULL))) AS accounts
  FROM (SELECT DISTINCT c.id AS filter_id, unnest(c.systemuser_ids) AS su_id FROM command_filters c) l
  JOIN system_users s ON s.id = l.su_id
  GROUP BY l.filter_id
),
rules AS (
  SELECT filter_id, list(struct_pack(id := id, type := type, priority := priority, content := content,
                                     action := action, ignore_case := ignore_case, comment := comment,
                                     reviewers := array_to_string(list_sort(list_distinct(list_filter(reviewer_ids, lambda x: x IS NOT NULL AND x <> ''))), ',')) ORDER BY id) AS rules
  FROM filter_rules GROUP BY filter_id
),
apps_l AS (
  SELECT filter_id, list(struct_pack(id := id, name := name, address := address, category := category, type := type) ORDER BY id) AS applications
  FROM fapps GROUP BY filter_id
)
SELECT c.id, c.name AS filter, c.is_active AS filter_type, c.comment, c.org_id, c.created_by,
       list_sort(c.user_ids) AS users, list_sort(c.user_group_ids) AS user_groups,
       list_sort(c.asset_ids) AS assets, list_sort(c.node_ids) AS nodes,
       coalesce(a.applications, []) AS applications, coalesce(f.accounts, []::VARCHAR[]) AS accounts,
       coalesce(r.rules, []) AS rules
FROM command_filters c LEFT JOIN apps_l a ON a.filter_id = c.id LEFT JOIN facc f ON f.filter_id = c.id
LEFT JOIN rules r ON r.filter_id = c.id
