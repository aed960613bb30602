-- uses: warehouse
SELECT d.device_type, count(*) AS usage_count
FROM fact_listens f JOIN dim_device d ON d.device_id = f.device_id
GROUP BY d.device_type ORDER BY usage_count DESC
