"""Job entry points. Each takes a SparkSession and an input directory and returns a DataFrame.

Jobs that persist tables also take ``output_dir``, the warehouse root. If it is omitted, they use
a temporary directory under ``spark.checkpoint.dir`` that lasts until the application ends.
"""
