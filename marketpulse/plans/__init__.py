"""Jobs over a folder of stored tables.

Each job takes a Spark session and the folder holding the tables, builds its
plan from the stored topic logs and serving tables, and returns a DataFrame.
"""
