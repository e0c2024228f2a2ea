SELECT table_name, column_name, data_type FROM information_schema.columns
WHERE regexp_matches(table_name, '^(pol_|premium_|t_loss_reserve$)')
