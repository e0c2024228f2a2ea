-- uses: source_columns, vehicle_details
WITH judged AS (
    SELECT *, count(veh_unit_pk) OVER (PARTITION BY table_name, veh_unit_pk) AS rows_of_key,
           veh_unit_pk IN (SELECT veh_unit_pk FROM pol_vehicle) AS known
    FROM source_columns LEFT JOIN vehicle_details USING (table_name)
    WHERE column_name = 'veh_unit_pk' AND table_name != 'pol_vehicle'
)
SELECT table_name, count(content) AS row_count, row_count - count(veh_unit_pk) AS null_keys,
       count(DISTINCT veh_unit_pk) FILTER (rows_of_key > 1) AS repeated_keys, max(rows_of_key) AS max_rows_per_key,
       row_count - count(DISTINCT content) AS duplicate_rows, count(veh_unit_pk) FILTER (NOT known) AS orphan_rows,
       (SELECT count(*) FROM pol_vehicle) - count(DISTINCT veh_unit_pk) FILTER (known) AS missing_vehicles
FROM judged GROUP BY table_name
