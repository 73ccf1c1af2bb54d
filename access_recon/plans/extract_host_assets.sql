-- All hosts with ip as address and hostname as name.
SELECT id, ip AS address, hostname AS name, protocols, is_active, public_ip, created_by, date_created,
       comment, domain_id, org_id, platform_id, admin_user_id
FROM hosts
