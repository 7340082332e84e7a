"""Directory and marker file utilities for any Hadoop-compatible file system."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def get_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def partition_columns(
    spark: SparkSession, directory: str, columns: Sequence[str]
) -> list[str]:
    """Return the subset of ``columns`` that a directory is partitioned by, outermost first."""

    def is_partitioned_by_any(names: Sequence[str]) -> bool:
        fs, pattern = get_fs_and_path(spark, f"{directory}/{{{','.join(names)}}}=*")
        return bool(fs.globStatus(pattern))

    if not is_partitioned_by_any(columns):
        return []
    name = next(name for name in columns if is_partitioned_by_any([name]))
    return [name, *partition_columns(spark, f"{directory}/{name}=*", columns)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and its parent directories if they do not exist."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def list_name_suffixes(
    spark: SparkSession, directory: str, prefix: str = ""
) -> list[str]:
    """List the suffixes of entries starting with ``prefix``; empty if the directory is missing."""
    fs, hadoop_path = get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(
        name.removeprefix(prefix) for name in names if name.startswith(prefix)
    )


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """Recursively list the ``path`` and ``bytes`` of the data files in a directory.

    File contents are not read. Markers and checksums are excluded, and a missing directory yields
    an empty DataFrame.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([directory] if exists(spark, directory) else [])
    return files_df.selectExpr("_metadata.file_path AS path", "length AS bytes")


def save_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Snappy-compressed Parquet and read it back."""
    df.write.parquet(path, mode="overwrite", compression="snappy")
    return df.sparkSession.read.schema(df.schema).parquet(path)
