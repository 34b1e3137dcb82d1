-- uses: clean_school_results, latest_school_pages
SELECT school_id, max(merit_value) AS best_merit,
    row_number() OVER (ORDER BY max(merit_value) DESC, school_id) AS queue_position,
    school_id IN (SELECT school_id FROM latest_school_pages) AS page_landed
FROM clean_school_results
ANTI JOIN address_cache USING (school_id)
GROUP BY school_id
