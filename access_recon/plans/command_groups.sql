-- One command group per rule of a known filter; equal ids keep the lowest rule id.
WITH 
rn AS (
  SELECT r.id, coalesce((SELECT string_agg(u.name, ', ' ORDER BY u.id) FROM portal_users u
                         WHERE list_contains(r.reviewer_ids, u.id) AND u.id <> ''), '') AS names
  FROM filter_rules r
),

grp_all AS (
  SELECT *, (substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(type AS VARCHAR), '') || ':' || coalesce(CAST(name AS VARCHAR), '') || ':' || coalesce(CAST(content AS VARCHAR), '') || ':' || coalesce(CAST(CASE WHEN ignore_case THEN 'true' ELSE 'false' END AS VARCHAR), '') || ':' || coalesce(CAST(comment AS VARCHAR), '') || ':' || coalesce(CAST(action AS VARCHAR), '') || ':' || coalesce(CAST(org_id AS VARCHAR), ''))), 1, 12) || '5' || substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(type AS VARCHAR), '') || ':' || coalesce(CAST(name AS VARCHAR), '') || ':' || coalesce(CAST(content AS VARCHAR), '') || ':' || coalesce(CAST(CASE WHEN ignore_case THEN 'true' ELSE 'false' END AS VARCHAR), '') || ':' || coalesce(CAST(comment AS VARCHAR), '') || ':' || coalesce(CAST(action AS VARCHAR), '') || ':' || coalesce(CAST(org_id AS VARCHAR), ''))), 14, 3) || translate(substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(type AS VARCHAR), '') || ':' || coalesce(CAST(name AS VARCHAR), '') || ':' || coalesce(CAST(content AS VARCHAR), '') || ':' || coalesce(CAST(CASE WHEN ignore_case THEN 'true' ELSE 'false' END AS VARCHAR), '') || ':' || coalesce(CAST(comment AS VARCHAR), '') || ':' || coalesce(CAST(action AS VARCHAR), '') || ':' || coalesce(CAST(org_id AS VARCHAR), ''))), 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(type AS VARCHAR), '') || ':' || coalesce(CAST(name AS VARCHAR), '') || ':' || coalesce(CAST(content AS VARCHAR), '') || ':' || coalesce(CAST(CASE WHEN ignore_case THEN 'true' ELSE 'false' END AS VARCHAR), '') || ':' || coalesce(CAST(comment AS VARCHAR), '') || ':' || coalesce(CAST(action AS VARCHAR), '') || ':' || coalesce(CAST(org_id AS VARCHAR), ''))), 18, 15)) AS id FROM (
    SELECT r.id AS rule_id, r.filter_id,
           coalesce(c.name, '') || '-' || CASE r.action WHEN 9 THEN 'accept' WHEN 0 THEN 'reject' WHEN 2 THEN 'review' ELSE 'accept' END || '-' ||
             right((substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(c.name, '') || CASE r.action WHEN 9 THEN 'accept' WHEN 0 THEN 'reject' WHEN 2 THEN 'review' ELSE 'accept' END || coalesce(r.content, '') || coalesce(r.comment, ''))), 1, 12) || '5' || substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(c.name, '') || CASE r.action WHEN 9 THEN 'accept' WHEN 0 THEN 'reject' WHEN 2 THEN 'review' ELSE 'accept' END || coalesce(r.content, '') || coalesce(r.comment, ''))), 14, 3) || translate(substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(c.name, '') || CASE r.action WHEN 9 THEN 'accept' WHEN 0 THEN 'reject' WHEN 2 THEN 'review' ELSE 'accept' END || coalesce(r.content, '') || coalesce(r.comment, ''))), 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(c.name, '') || CASE r.action WHEN 9 THEN 'accept' WHEN 0 THEN 'reject' WHEN 2 THEN 'review' ELSE 'accept' END || coalesce(r.content, '') || coalesce(r.comment, ''))), 18, 15)), 4) AS name,
           coalesce(r.type, '') AS type, coalesce(r.content, '') AS content, r.ignore_case,
           coalesce(r.comment, '') || chr(10) || 'reviewers: ' || rn.names AS comment,
           CASE r.action WHEN 9 THEN 'accept' WHEN 0 THEN 'reject' WHEN 2 THEN 'review' ELSE 'accept' END AS action, coalesce(c.org_id, '') AS org_id,
           coalesce(c.created_by, '') AS created_by, coalesce(c.created_by, '') AS updated_by
    FROM filter_rules r JOIN command_filters c ON c.id = r.filter_id JOIN rn ON rn.id = r.id) y
)
SELECT id, rule_id, filter_id, name, type, content, ignore_case, comment, action, org_id, created_by, updated_by
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY rule_id) AS rk FROM grp_all) WHERE rk = 1
