"""File and directory helpers built on the same Hadoop file systems that Spark uses."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from fnmatch import fnmatchcase
from functools import partial

from pyspark.sql import SparkSession

MAX_CONCURRENT_LISTINGS = 16


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_existing_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, raising if it is missing so a typo is not read as an empty directory."""
    if not exists(spark, path):
        raise FileNotFoundError(f"there is nothing at {path}")
    return path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` qualified with the scheme and authority that Spark would use."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Return the entry names directly under ``folder``, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def list_folder_contents(
    spark: SparkSession, folders: Iterable[str]
) -> list[list[str]]:
    """Run ``names_in`` on ``folders`` concurrently, since object store listings are slow."""
    with ThreadPoolExecutor(MAX_CONCURRENT_LISTINGS) as pool:
        return list(pool.map(partial(names_in, spark), folders))


def require_layout(spark: SparkSession, folder: str, *level_patterns: str) -> None:
    """Raise ``FileExistsError`` unless the entries under ``folder`` match each level's glob.

    This prevents an overwrite from wiping the wrong directory. Hidden entries are ignored, and
    the check only descends into the first entry at each level.
    """
    for pattern in level_patterns:
        names = [
            name for name in names_in(spark, folder) if not name.startswith((".", "_"))
        ]
        if unexpected_names := [
            name for name in names if not fnmatchcase(name, pattern)
        ]:
            raise FileExistsError(
                f"will not overwrite {folder}, which holds {unexpected_names[0]}"
            )
        if not names:
            return
        folder = f"{folder}/{names[0]}"


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename ``path`` to ``new_path``, which must not already exist."""
    fs, source = _resolve(spark, path)
    _, target = _resolve(spark, new_path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"cannot rename {path} to {new_path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
