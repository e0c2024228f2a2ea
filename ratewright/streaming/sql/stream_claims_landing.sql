-- uses: land_prefilter
SELECT DISTINCT * FROM land_prefilter
