-- Apps whose attributes do not decode, with the reason.
WITH 
checked AS (
  SELECT id, category, type, attrs,
         coalesce(json_type(CASE WHEN json_valid(attrs) THEN attrs END) = 'OBJECT' AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.host') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.host') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.database') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.database') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.cluster') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.cluster') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.path') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.path') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.asset') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.asset') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.ca_cert') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.ca_cert') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.cert_key') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.cert_key') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.client_cert') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.client_cert') IN ('NULL', 'VARCHAR')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.port') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.port') IN ('NULL', 'BIGINT', 'UBIGINT')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.use_ssl') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.use_ssl') IN ('NULL', 'BOOLEAN')) AND (json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.allow_invalid_cert') IS NULL OR json_type(CASE WHEN json_valid(attrs) THEN attrs END, '$.allow_invalid_cert') IN ('NULL', 'BOOLEAN')), false) AS ok,
         coalesce(json_type(CASE WHEN json_valid(attrs) THEN attrs END) = 'OBJECT', false) AS is_object
  FROM apps
)
SELECT id, category, type,
       CASE WHEN attrs IS NULL THEN 'null' WHEN NOT is_object THEN 'malformed' ELSE 'mistyped' END AS reason
FROM checked WHERE NOT ok
