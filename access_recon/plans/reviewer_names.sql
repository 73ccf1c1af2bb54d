-- Display names of each rule's known reviewers.
WITH 
rn AS (
  SELECT r.id, coalesce((SELECT string_agg(u.name, ', ' ORDER BY u.id) FROM portal_users u
                         WHERE list_contains(r.reviewer_ids, u.id) AND u.id <> ''), '') AS names
  FROM filter_rules r
)
SELECT * FROM rn
