-- uses: geocoded_places, probe_caches
SELECT g.* EXCLUDE (provider)
FROM geocoded_places g
SEMI JOIN probe_caches p ON p.address IS NOT DISTINCT FROM g.address AND p.municipality IS NOT DISTINCT FROM g.municipality
WHERE provider = 'backup'
