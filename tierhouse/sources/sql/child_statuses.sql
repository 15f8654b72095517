SELECT * REPLACE (pos::INTEGER AS pos) FROM status_entries
