"""A log of what a store holds, so that writers can overlap.

Each entry lists the store's complete set of batches. The next entry is created only if no one has
created it yet, so of two writers that start from the same entry one wins and the other looks again.
What no entry lists was never committed, and readers pass it over.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from airstar.sources.versions import file_system

LOG_DIR = "_commits"


def latest(spark: SparkSession, root: str) -> tuple[int, list[str]]:
    """Number and batches of the latest entry; 0 and none for a store without one."""
    fs, folder = file_system(spark, f"{root}/{LOG_DIR}")
    if not fs.exists(folder):
        return 0, []
    numbers = [int(f.getPath().getName()) for f in fs.listStatus(folder) if f.getPath().getName().isdigit()]
    if not numbers:
        return 0, []
    text = spark.read.text(f"{root}/{LOG_DIR}/{max(numbers):020d}").collect()
    return max(numbers), [r.value for r in text]


def append(spark: SparkSession, root: str, number: int, batches: list[str]) -> bool:
    """Create entry ``number``; False if it exists, whoever made it.

    The entry is written under another name and renamed, which a shared file system refuses when
    the name is taken.
    """
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    fs, draft = file_system(spark, f"{root}/{LOG_DIR}/draft-{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    try:
        out.write(bytearray("\n".join(batches).encode()))
    finally:
        out.close()
    entry = fs.makeQualified(hadoop.Path(f"{root}/{LOG_DIR}/{number:020d}"))
    files = hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    try:
        files.rename(fs.makeQualified(draft), entry, sc._gateway.new_array(hadoop.Options.Rename, 0))
    except Exception:
        if fs.exists(entry):
            return False
        raise
    return True
