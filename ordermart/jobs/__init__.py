"""Runnable jobs: each takes a session and a source folder (plus options),
builds its table from the landed feeds, writes it to the warehouse where the
job's purpose is a stored table, and returns the result as a DataFrame."""
