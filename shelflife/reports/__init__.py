"""Read-only reports. Each takes a SparkSession and the folder of an export or a warehouse."""
