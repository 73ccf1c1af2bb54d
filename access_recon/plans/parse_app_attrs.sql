-- Typed attribute columns of each app.
WITH 
checked AS (
  SELECT id, category, type, attrs,
         coalesce(json_type(CASE WHEN json_valid(attrs) THEN attrs END) = 'OBJECT' AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.host') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.host') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.database') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.database') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.cluster') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.cluster') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.path') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.path') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.asset') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.asset') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.ca_cert') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.ca_cert') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.cert_key') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.cert_key') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.client_cert') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.client_cert') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.port') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.port') IN ('NULL', 'BIGINT', 'UBIGINT')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.use_ssl') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.use_ssl') IN ('NULL', 'BOOLEAN')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.allow_invalid_cert') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.allow_invalid_cert') IN ('NULL', 'BOOLEAN')), false) AS ok,
         coalesce(json_type(CASE WHEN json_valid(attrs) THEN attrs END) = 'OBJECT', false) AS is_object
  FROM apps
),
parsed AS (
  SELECT id, category,
       CASE WHEN ok THEN coalesce(json_extract_string(attrs, '$.host'), '') ELSE '' END AS host,
       CASE WHEN ok THEN coalesce(json_extract_string(attrs, '$.database'), '') ELSE '' END AS database,
       CASE WHEN ok THEN coalesce(json_extract_string(attrs, '$.cluster'), '') ELSE '' END AS cluster,
       CASE WHEN ok THEN coalesce(json_extract_string(attrs, '$.path'), '') ELSE '' END AS path,
       CASE WHEN ok THEN coalesce(json_extract_string(attrs, '$.asset'), '') ELSE '' END AS asset,
       CASE WHEN ok THEN coalesce(json_extract_string(attrs, '$.ca_cert'), '') ELSE '' END AS ca_cert,
       CASE WHEN ok THEN coalesce(json_extract_string(attrs, '$.cert_key'), '') ELSE '' END AS cert_key,
       CASE WHEN ok THEN coalesce(json_extract_string(attrs, '$.client_cert'), '') ELSE '' END AS client_cert,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(attrs, '$.port') AS INTEGER), 0) ELSE 0 END AS port,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(attrs, '$.use_ssl') AS BOOLEAN), false) ELSE false END AS use_ssl,
       CASE WHEN ok THEN coalesce(TRY_CAST(json_extract(attrs, '$.allow_invalid_cert') AS BOOLEAN), false) ELSE false END AS allow_invalid_cert,
       ok
  FROM checked
)
SELECT id, host, port, use_ssl, database, allow_invalid_cert, ca_cert, cert_key, client_cert, cluster, path, asset,
       CASE category WHEN 'db' THEN host WHEN 'k8s' THEN cluster WHEN 'app' THEN path ELSE '' END AS address, ok
FROM parsed
