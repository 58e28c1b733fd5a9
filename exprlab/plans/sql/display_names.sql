, named AS (
    SELECT feature_id, replace(replace(replace(feature_id, '[', ''), ']', ''), '<', '') AS display_name
    FROM prevalent)
SELECT feature_id, display_name, count(*) OVER (PARTITION BY display_name) > 1 AS collides
FROM named
