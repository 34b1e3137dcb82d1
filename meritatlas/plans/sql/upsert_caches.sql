-- uses: export_cache_files, import_address_cache_files, import_coord_cache_files
WITH imported(cache_name, entry_key, address, latitude, longitude) AS (
    SELECT 'address', school_id, address, NULL, NULL FROM import_address_cache_files
    UNION ALL
    SELECT 'coord', cache_key, NULL, latitude, longitude FROM import_coord_cache_files
)
SELECT i.*, CASE WHEN c.entry_key IS NULL THEN 'inserted'
    WHEN (i.address, i.latitude, i.longitude) IS NOT DISTINCT FROM (c.address, c.latitude, c.longitude) THEN 'unchanged'
    ELSE 'updated' END AS action
FROM imported i
LEFT JOIN export_cache_files c ON c.cache_name = i.cache_name AND c.entry_key = i.entry_key
UNION ALL
SELECT *, 'kept' FROM export_cache_files ANTI JOIN imported USING (cache_name, entry_key)
