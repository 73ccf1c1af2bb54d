-- Command filter headers.
SELECT id, name, is_active, comment, org_id, created_by FROM command_filters
