"""Jobs: each function takes a Spark session and the folder holding the input
tables (``<name>.parquet``) and returns the job's result as a DataFrame."""
