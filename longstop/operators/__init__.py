"""General-purpose DataFrame operations that Spark lacks, designed to tolerate key skew."""
