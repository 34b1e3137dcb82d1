-- uses: cache_only_run
SELECT row_id, school_id, school_name, municipality, address, merit_value, school_type, latitude, longitude,
    color, merit_rank,
    if(school_type = 'Enskild', 'Private (Enskild)', 'Municipal (Kommunal)') AS type_label,
    if(school_type = 'Enskild', 'diamond', 'circle') AS shape,
    if(school_type = 'Enskild', 8, 6) AS radius,
    printf('<b>%s</b><br>Type: %s<br>Merit: %.1f/340<br>Municipality: %s<br>Address: %s',
        coalesce(school_name, 'nan'), type_label, merit_value, coalesce(municipality, 'nan'), address) AS popup,
    count(*) FILTER (school_type = 'Enskild') OVER () AS private_total,
    count(*) FILTER (school_type = 'Kommunal') OVER () AS municipal_total
FROM cache_only_run
JOIN (SELECT row_id, owner_type AS school_type FROM school_results) USING (row_id)
