-- Every row that belongs to a vehicle, with its table and its whole content as text.
SELECT 'pol_cvg' AS table_name, veh_unit_pk, to_json(t)::VARCHAR AS content FROM pol_cvg t
UNION ALL SELECT 'pol_vehicleraw', veh_unit_pk, to_json(t) FROM pol_vehicleraw t
UNION ALL SELECT 'premium_bi', veh_unit_pk, to_json(t) FROM premium_bi t
UNION ALL SELECT 'premium_pip', veh_unit_pk, to_json(t) FROM premium_pip t
UNION ALL SELECT 'premium_pd', veh_unit_pk, to_json(t) FROM premium_pd t
UNION ALL SELECT 'premium_coll', veh_unit_pk, to_json(t) FROM premium_coll t
UNION ALL SELECT 'premium_comp', veh_unit_pk, to_json(t) FROM premium_comp t
UNION ALL SELECT 'premium_umbi', veh_unit_pk, to_json(t) FROM premium_umbi t
UNION ALL SELECT 'premium_umpd', veh_unit_pk, to_json(t) FROM premium_umpd t
UNION ALL SELECT 'premium_total_veh', veh_unit_pk, to_json(t) FROM premium_total_veh t
