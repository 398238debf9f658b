-- Exact stored GiB per storage tier.
WITH t AS (SELECT size,
                  CASE WHEN lower(bucket) LIKE '%bronze%' OR lower(bucket) LIKE '%raw%' OR lower(bucket) LIKE '%landing%' THEN 'bronze'
                       WHEN lower(bucket) LIKE '%warehouse%' OR lower(bucket) LIKE '%processed%' OR lower(bucket) LIKE '%curated%' THEN 'warehouse'
                  END AS tier
           FROM bucket_objects)
SELECT COALESCE(round(SUM(size) FILTER (WHERE tier = 'bronze') / 1073741824.0, 6), 0.0) AS bronze_storage_used,
       COALESCE(round(SUM(size) FILTER (WHERE tier = 'warehouse') / 1073741824.0, 6), 0.0) AS warehouse_storage_used
FROM t
