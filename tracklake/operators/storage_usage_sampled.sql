-- Sampled storage estimate of the last bucket of each tier.
WITH t AS (SELECT bucket, object_key, size,
                  CASE WHEN lower(bucket) LIKE '%bronze%' OR lower(bucket) LIKE '%raw%' OR lower(bucket) LIKE '%landing%' THEN 'bronze'
                       WHEN lower(bucket) LIKE '%warehouse%' OR lower(bucket) LIKE '%processed%' OR lower(bucket) LIKE '%curated%' THEN 'warehouse'
                  END AS tier
           FROM bucket_objects),
     last AS (SELECT tier, MAX(bucket) AS bucket FROM t WHERE tier IS NOT NULL GROUP BY tier),
     ranked AS (SELECT t.tier, t.size, ROW_NUMBER() OVER (PARTITION BY t.tier ORDER BY t.object_key COLLATE "C", t.size) AS n
                FROM t JOIN last USING (tier, bucket)),
     est AS (SELECT tier, round(AVG(size) FILTER (WHERE n <= 10) * COUNT(*) / 1073741824.0, 6) AS v
             FROM ranked WHERE n <= 50 GROUP BY tier)
SELECT COALESCE((SELECT v FROM est WHERE tier = 'bronze'), 0.0) AS bronze_storage_used,
       COALESCE((SELECT v FROM est WHERE tier = 'warehouse'), 0.0) AS warehouse_storage_used
