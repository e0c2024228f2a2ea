-- uses: source_columns
WITH cells AS (
    SELECT table_name, true AS is_row,
           unnest(json_keys(record)) AS column_name, unnest(json_extract_string(record, '$.*')) AS cell
    FROM (
        SELECT 'pol_vehicle' AS table_name, to_json(t) AS record FROM (SELECT COLUMNS(*)::VARCHAR FROM pol_vehicle) t
        UNION ALL SELECT 'pol_cvg', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM pol_cvg) t
        UNION ALL SELECT 'pol_vehicleraw', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM pol_vehicleraw) t
        UNION ALL SELECT 'premium_bi', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM premium_bi) t
        UNION ALL SELECT 'premium_pip', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM premium_pip) t
        UNION ALL SELECT 'premium_pd', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM premium_pd) t
        UNION ALL SELECT 'premium_coll', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM premium_coll) t
        UNION ALL SELECT 'premium_comp', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM premium_comp) t
        UNION ALL SELECT 'premium_umbi', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM premium_umbi) t
        UNION ALL SELECT 'premium_umpd', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM premium_umpd) t
        UNION ALL SELECT 'premium_total_veh', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM premium_total_veh) t
        UNION ALL SELECT 't_loss_reserve', to_json(t) FROM (SELECT COLUMNS(*)::VARCHAR FROM t_loss_reserve) t
    )
), typed AS (
    SELECT *,
           regexp_matches(data_type, 'INT|DECIMAL') AS is_number, data_type = 'VARCHAR' AS is_text,
           (TRY_CAST(if(is_number, cell, '0') AS DECIMAL(38, 2)), cell) AS position,
           if(column_name = 'trans_ts', cell[:19], cell) AS shown
    FROM source_columns LEFT JOIN cells USING (table_name, column_name)
)
SELECT table_name, column_name, count(is_row) AS row_count, row_count - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, arg_min(shown, position) AS min_value, arg_max(shown, position) AS max_value,
       if(is_text, max(length(cell)), NULL) AS max_length,
       if(is_text, count(*) FILTER (cell LIKE ' %' OR cell LIKE '% '), NULL) AS padded_count
FROM typed GROUP BY table_name, column_name, is_text
