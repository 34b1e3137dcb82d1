-- uses: national_rank, clean_school_results
SELECT row_id, s.school_id, s.municipality, county, merit_rank,
    if(s.municipality IS NULL, NULL, row_number() OVER (PARTITION BY s.municipality ORDER BY merit_rank)) AS municipality_rank,
    if(s.municipality IS NULL, NULL, count(*) OVER (PARTITION BY s.municipality)) AS municipality_total,
    if(county IS NULL, NULL, row_number() OVER (PARTITION BY county ORDER BY merit_rank)) AS county_rank,
    if(county IS NULL, NULL, count(*) OVER (PARTITION BY county)) AS county_total
FROM clean_school_results s
JOIN national_rank USING (row_id)
LEFT JOIN municipalities m ON m.municipality = s.municipality
