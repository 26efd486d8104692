"""Generic DataFrame operations that Spark lacks, independent of any retention rule."""
