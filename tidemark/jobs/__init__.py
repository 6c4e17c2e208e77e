"""Built-in jobs over the Parquet tables of a billing database.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that write
output use a new directory under `spark.checkpoint.dir`. If a job's result can be expressed in
DuckDB SQL, a `.sql` file of the same name is stored next to it, and the tests compare the two.
"""
