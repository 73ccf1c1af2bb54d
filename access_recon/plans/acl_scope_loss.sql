-- Command filters that protect less as command ACLs.
WITH r AS (SELECT filter_id, count(DISTINCT priority) AS priorities FROM filter_rules GROUP BY filter_id),
n AS (
  SELECT f.id, name, org_id, is_active, list_unique(user_group_ids)::BIGINT AS user_groups,
         list_unique(node_ids)::BIGINT AS nodes, list_unique(application_ids)::BIGINT AS applications, priorities,
         list_unique(user_ids) = 0 AS no_users, list_unique(asset_ids) = 0 AS no_assets
  FROM command_filters f JOIN r ON r.filter_id = f.id
)
SELECT * FROM n WHERE user_groups + nodes + applications > 0 OR priorities > 1
