-- Chrome remote apps as web assets.
SELECT coalesce(id, '') AS id, coalesce(name, '') AS name, coalesce(CASE WHEN json_valid(attrs) THEN json_extract_string(attrs, '$.chrome_target') END, '') AS address,
       coalesce(CASE WHEN json_valid(attrs) THEN json_extract_string(attrs, '$.chrome_username') END, '') AS username, coalesce(CASE WHEN json_valid(attrs) THEN json_extract_string(attrs, '$.chrome_password') END, '') AS password,
       coalesce(org_id, '') AS org_id, coalesce(created_by, '') AS created_by, date_created,
       coalesce(comment, '') AS comment
FROM apps WHERE category = 'remote_app' AND type = 'chrome'
