SELECT * EXCLUDE (basis) FROM statements WHERE basis = 'full'
