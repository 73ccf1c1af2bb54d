-- db and cloud apps with address and zone name.
WITH 
appdom AS (
  SELECT a.id, coalesce(a.name, '') AS name,
         CASE WHEN a.category = 'db' THEN coalesce(CASE WHEN json_valid(a.attrs) THEN json_extract_string(a.attrs, '$.host') END, '') ELSE coalesce(CASE WHEN json_valid(a.attrs) THEN json_extract_string(a.attrs, '$.cluster') END, '') END AS address,
         coalesce(a.org_id, '') AS org_id, coalesce(a.category, '') AS category,
         coalesce(a.created_by, '') AS created_by, a.date_created, coalesce(a.domain_id, '') AS domain_id,
         coalesce(d.name, '') AS domain_name, coalesce(a.comment, '') AS comment
  FROM apps a LEFT JOIN net_domains d ON d.id = a.domain_id
  WHERE a.category IN ('db', 'cloud')
)
SELECT * FROM appdom
