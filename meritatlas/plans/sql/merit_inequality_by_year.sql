-- uses: merge_yearly_results
SELECT school_year, count(*) AS schools, var_pop(merit_value) AS merit_variance,
    if(avg(merit_value) > 0, sum(gaps) / (2 * count(*) ** 2 * avg(merit_value)), NULL) AS gini,
    avg((county_mean - year_mean) ** 2) / nullif(merit_variance, 0) AS county_share,
    avg((town_mean - county_mean) ** 2) / nullif(merit_variance, 0) AS municipality_share,
    avg((merit_value - town_mean) ** 2) / nullif(merit_variance, 0) AS within_share
FROM (
    SELECT *, avg(merit_value) OVER (PARTITION BY school_year) AS year_mean,
        avg(merit_value) OVER (PARTITION BY school_year, county) AS county_mean,
        avg(merit_value) OVER (PARTITION BY school_year, municipality) AS town_mean
    FROM (
        SELECT school_year, a.school_id, a.municipality, a.merit_value, sum(abs(a.merit_value - b.merit_value)) AS gaps
        FROM merge_yearly_results a JOIN merge_yearly_results b USING (school_year)
        GROUP BY ALL
    )
    LEFT JOIN municipalities USING (municipality)
)
GROUP BY school_year
