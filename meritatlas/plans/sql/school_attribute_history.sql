-- uses: merge_yearly_results
WITH filled AS (
    SELECT school_id, school_year, {
        school_name: last_value(school_name IGNORE NULLS) OVER years,
        municipality: last_value(municipality IGNORE NULLS) OVER years,
        owner_type: last_value(nullif(owner_type, 'Unknown') IGNORE NULLS) OVER years
    } AS state
    FROM merge_yearly_results
    WINDOW years AS (PARTITION BY school_id ORDER BY school_year)
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY school_id ORDER BY school_year) AS is_change
    FROM filled
), numbered AS (
    SELECT *, (count_if(is_change) OVER (PARTITION BY school_id ORDER BY school_year))::INT AS version FROM marked
)
SELECT school_id, version, state.school_name, state.municipality, state.owner_type,
    min(school_year) AS first_year, max(school_year) AS last_year,
    version = max(version) OVER (PARTITION BY school_id) AS is_latest
FROM numbered
GROUP BY school_id, version, state
