-- uses: clean_school_results
SELECT municipality,
    count(*) FILTER (owner_type = 'Enskild') AS private_schools,
    count(*) FILTER (owner_type = 'Kommunal') AS municipal_schools,
    avg(merit_value) FILTER (owner_type = 'Enskild') AS private_mean,
    avg(merit_value) FILTER (owner_type = 'Kommunal') AS municipal_mean,
    private_mean - municipal_mean AS merit_gap
FROM clean_school_results
WHERE municipality IS NOT NULL AND owner_type IN ('Enskild', 'Kommunal')
GROUP BY municipality
