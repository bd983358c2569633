"""Listing the files of a landing folder as a table.

The folder's own file system lists it, so no file is opened and empty files
are listed too.  Files and folders whose names start with '.' or '_' are
skipped, as Spark's readers skip them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per regular file under ``folder``: path, size_bytes, modified_at."""
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    top = len(fs.getFileStatus(root).getPath().toString())
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        status = files.next()
        path = status.getPath().toString()
        if not any(name[:1] in (".", "_") for name in path[top:].split("/")):
            modified = dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc)
            found.append((path, status.getLen(), modified))
    return spark.createDataFrame(found, "path string, size_bytes bigint, modified_at timestamp")
