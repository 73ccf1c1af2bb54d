-- Each rule with its reviewer ids as comma-joined text.
SELECT id, filter_id, type, priority, content, action, ignore_case, comment, array_to_string(list_sort(list_distinct(list_filter(reviewer_ids, lambda x: x IS NOT NULL AND x <> ''))), ',') AS reviewers
FROM filter_rules
