"""Jobs: each takes a Spark session and a table folder and returns a DataFrame."""
