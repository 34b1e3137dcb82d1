-- uses: mapped_rows
SELECT count(*) AS mapped,
    count(*) FILTER (owner_type = 'Enskild') AS private_schools,
    count(*) FILTER (owner_type = 'Kommunal') AS municipal_schools,
    mapped - private_schools - municipal_schools AS other_schools,
    min(merit_value) AS min_merit, max(merit_value) AS max_merit, avg(merit_value) AS mean_merit
FROM mapped_rows
