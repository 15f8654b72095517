"""Exact business reports. Each takes a session and a landing folder and returns a DataFrame."""
