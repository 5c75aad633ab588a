"""The named jobs. Each takes a SparkSession and the folder holding the landed tables and
returns a DataFrame; nothing is collected."""
