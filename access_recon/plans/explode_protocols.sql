-- One row per protocol token of a host.
WITH 
tokens AS (
  SELECT id AS asset_id, t FROM (SELECT id, unnest(string_split_regex(protocols, ' +')) AS t FROM hosts WHERE protocols IS NOT NULL)
  WHERE t <> ''
),
protos AS (
  SELECT asset_id, split_part(t, '/', 1) AS name,
         CASE WHEN strpos(t, '/') > 0 AND regexp_full_match(regexp_extract(t, '[^/]*$'), '[0-9]+')
              THEN coalesce(TRY_CAST(regexp_extract(t, '[^/]*$') AS INTEGER), 0) ELSE 0 END AS port
  FROM tokens
)
SELECT * FROM protos
