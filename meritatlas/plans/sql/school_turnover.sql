-- uses: merge_yearly_results
SELECT r.school_year, r.municipality, count(*) AS schools,
    CASE WHEN r.school_year - 1 IN (SELECT school_year FROM merge_yearly_results)
        THEN count(*) - count(earlier.school_id) END AS entered,
    CASE WHEN r.school_year + 1 IN (SELECT school_year FROM merge_yearly_results)
        THEN count(*) - count(later.school_id) END AS leaving
FROM merge_yearly_results r
LEFT JOIN merge_yearly_results earlier ON earlier.school_id = r.school_id AND earlier.school_year = r.school_year - 1
LEFT JOIN merge_yearly_results later ON later.school_id = r.school_id AND later.school_year = r.school_year + 1
GROUP BY r.school_year, r.municipality
