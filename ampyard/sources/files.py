"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


def locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path. The catalog would resolve a relative path against its own directory."""
    fs, hadoop_path = locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in `directory`, or an empty list if it doesn't exist."""
    fs, hadoop_path = locate(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def write_text(spark: SparkSession, directory: str, name: str, text: str) -> None:
    """Write a short UTF-8 file, such as a report or a marker."""
    fs, hadoop_path = locate(spark, f"{directory}/{name}")
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def delete_on_exit(spark: SparkSession, scratch_dir: str) -> None:
    """Mark a scratch directory created by this application for deletion when the application ends."""
    fs, hadoop_path = locate(spark, scratch_dir)
    fs.deleteOnExit(hadoop_path)
