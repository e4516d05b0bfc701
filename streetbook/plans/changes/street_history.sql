SELECT * EXCLUDE (ended_by) FROM street_versions
