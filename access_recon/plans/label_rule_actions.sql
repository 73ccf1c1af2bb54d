-- English and Chinese labels of rule actions.
SELECT id, action, CASE action WHEN 9 THEN 'accept' WHEN 0 THEN 'reject' WHEN 2 THEN 'review' ELSE 'accept' END AS label,
       CASE action WHEN 9 THEN '允许' WHEN 0 THEN '拒绝' WHEN 2 THEN '复核' ELSE '未知' END AS label_cn
FROM filter_rules
