-- Every column but the surrogate id.
SELECT * EXCLUDE (basis) FROM statements WHERE basis = 'full' AND year = 2024 AND month = 12
