-- ACL and group pairs of the same filter and action.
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
),

acl_all AS (
  SELECT *, (substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(action AS VARCHAR), '') || ':' || coalesce(CAST(name AS VARCHAR), '') || ':' || coalesce(CAST(users AS VARCHAR), '') || ':' || coalesce(CAST(assets AS VARCHAR), '') || ':' || coalesce(CAST(accounts AS VARCHAR), '') || ':' || coalesce(CAST(comment AS VARCHAR), ''))), 1, 12) || '5' || substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(action AS VARCHAR), '') || ':' || coalesce(CAST(name AS VARCHAR), '') || ':' || coalesce(CAST(users AS VARCHAR), '') || ':' || coalesce(CAST(assets AS VARCHAR), '') || ':' || coalesce(CAST(accounts AS VARCHAR), '') || ':' || coalesce(CAST(comment AS VARCHAR), ''))), 14, 3) || translate(substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(action AS VARCHAR), '') || ':' || coalesce(CAST(name AS VARCHAR), '') || ':' || coalesce(CAST(users AS VARCHAR), '') || ':' || coalesce(CAST(assets AS VARCHAR), '') || ':' || coalesce(CAST(accounts AS VARCHAR), '') || ':' || coalesce(CAST(comment AS VARCHAR), ''))), 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(action AS VARCHAR), '') || ':' || coalesce(CAST(name AS VARCHAR), '') || ':' || coalesce(CAST(users AS VARCHAR), '') || ':' || coalesce(CAST(assets AS VARCHAR), '') || ':' || coalesce(CAST(accounts AS VARCHAR), '') || ':' || coalesce(CAST(comment AS VARCHAR), ''))), 18, 15)) AS id FROM (
    SELECT c.id AS filter_id, coalesce(c.name, '') || '-' || x.action AS name, 50 AS priority, x.action,
           c.is_active, s.accounts, s.assets, s.users, coalesce(c.comment, '') AS comment,
           coalesce(c.org_id, '') AS org_id, coalesce(c.created_by, '') AS created_by,
           coalesce(c.created_by, '') AS updated_by
    FROM command_filters c
    JOIN (SELECT DISTINCT filter_id, CASE action WHEN 9 THEN 'accept' WHEN 0 THEN 'reject' WHEN 2 THEN 'review' ELSE 'accept' END AS action FROM filter_rules) x ON x.filter_id = c.id
    JOIN sel s ON s.id = c.id) y
),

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
SELECT DISTINCT a.id AS commandfilteracl_id, g.id AS commandgroup_id
FROM acl_all a JOIN grp_all g ON g.filter_id = a.filter_id AND g.action = a.action
