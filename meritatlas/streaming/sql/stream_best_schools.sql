-- uses: national_rank
SELECT merit_rank, row_id, school_id, school_name, merit_value FROM national_rank WHERE merit_rank <= 100
