-- Excluded cluster ids with the first matching reason.
WITH ids AS (
  SELECT cluster_id FROM clusters
  UNION SELECT cluster_id FROM riders WHERE cluster_id IS NOT NULL
  UNION SELECT cluster_id FROM deliveries WHERE cluster_id IS NOT NULL),
x AS (
  SELECT i.cluster_id, c.cluster_name, c.cluster_id IS NOT NULL AS known
  FROM ids i LEFT JOIN clusters c ON c.cluster_id = i.cluster_id),
r AS (
  SELECT cluster_id, cluster_name,
         CASE WHEN cluster_id IN (1, 19) THEN 'reserved'
              WHEN NOT known THEN 'unknown'
              WHEN cluster_name IS NULL THEN 'no_name'
              WHEN contains(lower(cluster_name), 'test') THEN 'test'
              WHEN contains(lower(cluster_name), 'hub') THEN 'hub'
              WHEN contains(lower(cluster_name), 'helper') THEN 'helper'
              WHEN contains(lower(cluster_name), 'snapdeal') THEN 'snapdeal' END AS reason
  FROM x)
SELECT cluster_id, cluster_name, reason FROM r WHERE reason IS NOT NULL
