SELECT 'streets' AS source_table, * FROM streets
UNION ALL BY NAME SELECT 'prior_streets' AS source_table, * FROM prior_streets
UNION ALL BY NAME SELECT 'street_changes' AS source_table, * FROM street_changes
