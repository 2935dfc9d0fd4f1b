"""Runnable jobs. Each takes a session and the location of the raw tables (plus optional
output locations) and returns the job's result as a DataFrame."""
