-- Final probe totals per address and port.
SELECT address, port, count(*)::BIGINT AS probes, count(*) FILTER (WHERE reachable)::BIGINT AS successes,
       max(probed_at) AS last_probed_at, count(*) FILTER (WHERE reachable) = 0 AS down
FROM port_probes GROUP BY address, port
