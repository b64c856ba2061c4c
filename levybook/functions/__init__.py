"""Column functions composed entirely of built-in Spark expressions."""
