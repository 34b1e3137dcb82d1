-- uses: typed_cache_only_run
SELECT row_id, latitude, longitude, shape, if(shape = 'diamond', 10, 8) AS radius, color AS fill_color,
    'black' AS stroke_color, merit_rank::VARCHAR AS label,
    printf('<b>#%d - %s</b><br>Type: %s<br>Merit: %.1f/340<br>Rank: %d of %d in Sweden<br>Municipality: %s<br>Address: %s',
        merit_rank, coalesce(school_name, 'nan'), type_label, merit_value, merit_rank, count(*) OVER (),
        coalesce(municipality, 'nan'), address) AS popup
FROM typed_cache_only_run
