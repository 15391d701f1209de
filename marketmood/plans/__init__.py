"""End-to-end jobs. Each public job takes a Spark session and the folder holding the input
tables (one Parquet dataset per table), runs one step of the study and returns its result as
a DataFrame. Jobs that store results write them under a fresh folder of the shared storage
named by ``spark.checkpoint.dir`` unless an output folder is given."""
