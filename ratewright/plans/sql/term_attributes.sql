-- uses: described_vehicles
SELECT pol_pk, max(COLUMNS(* EXCLUDE (pol_pk)))
FROM (SELECT pol_pk, pol_num, COLUMNS('_dt$'), attributes.* FROM described_vehicles)
GROUP BY pol_pk
