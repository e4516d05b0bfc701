SELECT DISTINCT * FROM typed_streets
