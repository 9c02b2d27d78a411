"""Small driver-side file-system helpers over Hadoop's FileSystem API.

They look at directory listings, move folders and keep small notes; no data
passes through them.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession

# Characters Spark percent-encodes in partition folder names.
_ESCAPED = set(chr(c) for c in range(0x01, 0x20)) | set('"#%\'*/:=?\\\x7f{[]^')


def escape_partition_value(value: str) -> str:
    """Encode a partition value the way Spark names partition folders."""
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


def unescape_partition_value(name: str) -> str:
    return unquote(name)


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def plain_path(spark: SparkSession, path: str) -> str:
    """The absolute path without scheme and host."""
    fs, jpath = _fs_and_path(spark, path)
    return fs.makeQualified(jpath).toUri().getPath()


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def mark(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, jpath = _fs_and_path(spark, path)
    fs.create(jpath, True).close()


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, True)
    out.write(text.encode())
    out.close()


def read_note(spark: SparkSession, path: str) -> str | None:
    """What ``write_note`` wrote, None without such a file."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written in this run."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def rename(spark: SparkSession, path: str, to: str) -> None:
    """Move a file or folder within a file system; fails if ``to`` exists."""
    fs, jpath = _fs_and_path(spark, path)
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(jpath, target):
        raise FileExistsError(f"cannot move {path} to {to}")


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path``, bookkeeping left out; none if it's missing."""
    if not exists(spark, path):
        return []
    fs, jpath = _fs_and_path(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(jpath)]
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when the folder exists and holds anything but bookkeeping files."""
    if not exists(spark, path):
        return False
    fs, jpath = _fs_and_path(spark, path)
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(jpath))


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of the ``column=value`` folders directly under ``path``."""
    if not exists(spark, path):
        return []
    fs, jpath = _fs_and_path(spark, path)
    prefix = f"{column}="
    values = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            values.append(unescape_partition_value(name[len(prefix):]))
    return values
