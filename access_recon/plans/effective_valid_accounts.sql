-- Host accounts of automatic users whose protocol the host lists.
SELECT a.id, a.asset_id, a.systemuser_id,
       CASE WHEN a.name = '' THEN s.name ELSE a.name END AS name,
       CASE WHEN (CASE WHEN a.username = '' THEN s.username ELSE a.username END) IS NULL
                 OR (CASE WHEN a.username = '' THEN s.username ELSE a.username END) = '' THEN 'null'
            ELSE (CASE WHEN a.username = '' THEN s.username ELSE a.username END) END AS username,
       coalesce(a.password, s.password, '') AS password,
       coalesce(a.private_key, s.private_key, '') AS private_key,
       coalesce(a.public_key, s.public_key, '') AS public_key
FROM host_accounts a JOIN system_users s ON s.id = a.systemuser_id
JOIN hosts h ON h.id = a.asset_id
WHERE s.login_mode = 'auto' AND strpos(h.protocols, s.protocol) > 0
