-- The most sessions that each host or app carried at once, and when.
WITH counted AS (
  SELECT DISTINCT id, replace(asset_id, '-', '') AS asset_id, date_start, date_end FROM login_sessions
  WHERE is_finished AND date_end > date_start
),
moments AS (
  SELECT asset_id, moment, sum(change) AS change FROM (
    SELECT asset_id, date_start AS moment, 1 AS change FROM counted UNION ALL SELECT asset_id, date_end, -1 FROM counted)
  GROUP BY ALL
),
running AS (SELECT asset_id, moment, sum(change) OVER (PARTITION BY asset_id ORDER BY moment) AS n FROM moments)
SELECT asset_id, (SELECT count(*) FROM counted c WHERE c.asset_id = r.asset_id) AS sessions, max(n)::BIGINT AS peak,
       arg_min(moment, (-n, moment)) AS peak_at
FROM running r GROUP BY asset_id
