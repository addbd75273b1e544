"""Jobs: each reads the raw line tables from a folder, runs the operators and
writes its result table. Every job takes ``(spark, tables)`` where ``tables``
is the folder holding ``<name>.parquet`` inputs, and returns the written
result read back as a DataFrame."""
