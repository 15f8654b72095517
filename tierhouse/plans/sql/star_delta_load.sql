SELECT * EXCLUDE (basis) FROM statements WHERE basis = 'incremental' AND year = 2024 AND month = 12
