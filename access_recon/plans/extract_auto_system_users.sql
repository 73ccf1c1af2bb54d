-- Automatic system users with NULL as ''.
SELECT coalesce(id, '') AS id, coalesce(name, '') AS name, coalesce(username, '') AS username,
       coalesce(password, '') AS password, coalesce(private_key, '') AS private_key,
       coalesce(public_key, '') AS public_key, coalesce(token, '') AS token, coalesce(type, '') AS type,
       coalesce(org_id, '') AS org_id, coalesce(comment, '') AS comment
FROM system_users WHERE login_mode = 'auto'
