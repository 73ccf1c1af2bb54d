-- Row and distinct-key counts of the source tables.
SELECT 'hosts' AS table_name, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS distinct_ids, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_first FROM hosts
UNION ALL SELECT 'system_users', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM system_users
UNION ALL SELECT 'host_accounts', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM host_accounts
UNION ALL SELECT 'apps', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM apps
UNION ALL SELECT 'app_accounts', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM app_accounts
UNION ALL SELECT 'login_sessions', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM login_sessions
UNION ALL SELECT 'net_domains', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM net_domains
UNION ALL SELECT 'portal_users', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM portal_users
UNION ALL SELECT 'command_filters', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM command_filters
UNION ALL SELECT 'filter_rules', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM filter_rules
UNION ALL SELECT 'app_grants', count(*), count(DISTINCT id), count(*) FILTER (WHERE id IS NULL) FROM app_grants
UNION ALL SELECT 'port_probes', count(*), count(DISTINCT (address, port)) FILTER (WHERE address IS NOT NULL AND port IS NOT NULL), count(*) FILTER (WHERE address IS NULL) FROM port_probes
