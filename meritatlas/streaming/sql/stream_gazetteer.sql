-- uses: build_gazetteer
SELECT * EXCLUDE (requested_at) FROM build_gazetteer
