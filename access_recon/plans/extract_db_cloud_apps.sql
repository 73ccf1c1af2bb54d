-- Every db or cloud app.
SELECT id, name, category, type, attrs, domain_id, org_id FROM apps WHERE category IN ('db', 'cloud')
