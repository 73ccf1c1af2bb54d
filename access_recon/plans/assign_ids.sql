-- Content-derived ids of hosts from org, hostname and ip.
SELECT id, (substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(org_id AS VARCHAR), '') || ':' || coalesce(CAST(hostname AS VARCHAR), '') || ':' || coalesce(CAST(ip AS VARCHAR), ''))), 1, 12) || '5' || substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(org_id AS VARCHAR), '') || ':' || coalesce(CAST(hostname AS VARCHAR), '') || ':' || coalesce(CAST(ip AS VARCHAR), ''))), 14, 3) || translate(substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(org_id AS VARCHAR), '') || ':' || coalesce(CAST(hostname AS VARCHAR), '') || ':' || coalesce(CAST(ip AS VARCHAR), ''))), 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(sha1(from_hex('00000000000000000000000000000000') || encode(coalesce(CAST(org_id AS VARCHAR), '') || ':' || coalesce(CAST(hostname AS VARCHAR), '') || ':' || coalesce(CAST(ip AS VARCHAR), ''))), 18, 15)) AS new_id FROM hosts
