-- uses: feature_matches
-- Closed quarters also lack the cover periods that began in 2025.
SELECT * FROM feature_matches WHERE yyyyqt >= 202403 OR pol_state_eff_dt < DATE '2025-01-01'
