-- uses: quarter_slices=vehicle_slices, policy_windows=vehicles_counted_once, claim_attach=claims_counted_once, exhibit2
SELECT * FROM exhibit2
