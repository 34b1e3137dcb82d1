-- uses: merge_yearly_results
SELECT * EXCLUDE (versions) FROM merge_yearly_results
