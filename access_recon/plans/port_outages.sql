-- Outages of each probed port, from the first failed moment to the next successful one.
WITH moments AS (
  SELECT address, port, probed_at, bool_or(reachable) AS up, count(*) AS probes FROM port_probes GROUP BY ALL
),
numbered AS (
  SELECT *, coalesce(sum(up::INT) OVER (PARTITION BY address, port ORDER BY probed_at
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS ups_before,
         min(probed_at) FILTER (up) OVER (PARTITION BY address, port ORDER BY probed_at
                                          ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_up
  FROM moments
)
SELECT address, port, min(probed_at) AS started_at, max(probed_at) AS last_failed_at, min(next_up) AS ended_at,
       sum(probes)::BIGINT AS failed_probes, (SELECT count(*) FROM hosts h WHERE h.ip = n.address) AS hosts
FROM numbered n WHERE NOT up GROUP BY address, port, ups_before
