-- Comments with the public address appended.
SELECT id, CASE WHEN public_ip IS NULL OR public_ip = '' THEN comment
                WHEN comment IS NULL OR comment = '' THEN 'public_ip: ' || public_ip
                ELSE comment || chr(10) || chr(10) || 'public_ip: ' || public_ip END AS comment
FROM hosts
