"""Replacing a table without deleting anything: versioned folders and a pointer file.

A table root holds one folder per written version and a ``_CURRENT`` file naming the version
readers use. Writing a new version never touches earlier ones; the pointer moves only after the
new version is complete, so readers see the old table or the new one, never a mix. ``expired`` lists
the versions that no one needs to read any more; nothing here deletes them.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

POINTER = "_CURRENT"
PUBLISHED = "_PUBLISHED"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path in its terms."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def new_version(root: str, at: datetime | None = None) -> str:
    """A fresh version folder name below ``root``, made ``at`` an instant (default: now).

    Names sort by that instant.
    """
    made = time.time_ns() if at is None else round(at.timestamp() * 1e6) * 1000
    return f"{root.rstrip('/')}/v-{made:020d}-{uuid.uuid4().hex[:8]}"


def _versions(spark: SparkSession, root: str) -> list[tuple[str, datetime, bool]]:
    """Path, instant and whether it was ever published, for each version below ``root``."""
    fs, folder = file_system(spark, root)
    found = []
    for status in fs.listStatus(folder) if fs.exists(folder) else []:
        name = status.getPath().getName()
        if name.startswith("v-"):
            made = datetime.fromtimestamp(int(name.split("-")[1]) / 1e9, timezone.utc)
            mark = file_system(spark, f"{root.rstrip('/')}/{name}/{PUBLISHED}")[1]
            found.append((f"{root.rstrip('/')}/{name}", made, fs.exists(mark)))
    return sorted(found)


def published(spark: SparkSession, root: str) -> list[tuple[str, datetime]]:
    """Every version that readers of ``root`` have ever been pointed at, with its instant."""
    return [(path, made) for path, made, seen in _versions(spark, root) if seen]


def expired(spark: SparkSession, root: str, before: datetime) -> list[str]:
    """Folders of the versions made ``before`` an instant that are not the current one.

    Remains of builds that never finished are among them.
    """
    now = current(spark, root)
    return [path for path, made, _ in _versions(spark, root) if made < before and path != now]


def publish(spark: SparkSession, root: str, version_path: str) -> None:
    """Point ``root`` at ``version_path`` (a folder directly below it).

    The pointer is written beside the old one and renamed over it, so readers always find one.
    """
    name = version_path.rstrip("/").rsplit("/", 1)[-1]
    fs, mark = file_system(spark, f"{version_path.rstrip('/')}/{PUBLISHED}")
    if fs.exists(mark.getParent()):
        fs.create(mark, True).close()
    pointer = f"{root.rstrip('/')}/{POINTER}"
    fs, hpath = file_system(spark, f"{pointer}-{uuid.uuid4().hex[:12]}")
    out = fs.create(hpath, False)
    try:
        out.write(bytearray((name + "\n").encode("utf-8")))
    finally:
        out.close()
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    overwrite = sc._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    files = hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(hpath), fs.makeQualified(hadoop.Path(pointer)), overwrite)


def current(spark: SparkSession, root: str) -> str | None:
    """The path of the version ``root`` points at, or None when nothing was published."""
    fs, hpath = file_system(spark, f"{root.rstrip('/')}/{POINTER}")
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        jio = spark.sparkContext._jvm.java.io
        name = jio.BufferedReader(jio.InputStreamReader(stream, "UTF-8")).readLine().strip()
    finally:
        stream.close()
    return f"{root.rstrip('/')}/{name}"
