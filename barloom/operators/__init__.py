"""Relational operators that Spark lacks, built from DataFrame operations."""
