SELECT * FROM pol_vehicle
