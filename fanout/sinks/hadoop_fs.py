"""Small helpers over the Hadoop FileSystem API of the session (any Hadoop URI)."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import SparkSession

HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Fs:
    """The Hadoop file system that holds ``path``, as seen by the Spark driver."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        # The session's Hadoop settings, as Spark's own writers see them (runtime
        # options such as store credentials included).
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def qualify(self, p: str) -> str:
        return self.fs.makeQualified(self.path(p)).toString()

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and bool(self.fs.getFileStatus(self.path(p)).isDirectory())

    def size(self, p: str) -> int:
        """Bytes of a file, or of all files under a folder."""
        return self.fs.getContentSummary(self.path(p)).getLength()

    def mkdirs(self, p: str) -> None:
        if not self.fs.mkdirs(self.path(p)):
            raise OSError(f"could not create {p}")

    def list_dirs(self, p: str) -> list[str]:
        """Names of the direct subdirectories of ``p`` (empty when ``p`` is absent)."""
        if not self.exists(p):
            return []
        return sorted(st.getPath().getName() for st in self.fs.listStatus(self.path(p)) if st.isDirectory())

    def glob_dirs(self, pattern: str) -> list[str]:
        """Full paths of the directories matching a glob, in one listing call."""
        found = self.fs.globStatus(self.path(pattern))
        if found is None:
            return []
        return sorted(st.getPath().toString() for st in found if st.isDirectory())

    def list_files(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return sorted(st.getPath().getName() for st in self.fs.listStatus(self.path(p)) if st.isFile())

    def rename(self, src: str, dst: str) -> None:
        """Rename, raising when the file system reports failure instead of throwing."""
        if not self.fs.rename(self.path(src), self.path(dst)):
            raise OSError(f"rename {src} -> {dst} failed")

    def touch(self, p: str) -> None:
        self.fs.create(self.path(p), True).close()

    def write_text(self, p: str, text: str) -> None:
        out = self.fs.create(self.path(p), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        stream = self.fs.open(self.path(p))
        try:
            scanner = self._jvm.java.util.Scanner(stream, "UTF-8").useDelimiter("\\A")
            return scanner.next() if scanner.hasNext() else ""
        finally:
            stream.close()

    def delete_tree(self, p: str) -> None:
        """Delete a folder this process created in the same run."""
        self.fs.delete(self.path(p), True)


def partition_value(dir_name: str, column: str) -> str | None:
    """Decode ``column=value`` as written by Spark; the default partition is null."""
    prefix = column + "="
    if not dir_name.startswith(prefix):
        raise ValueError(f"{dir_name!r} is not a {column} partition directory")
    raw = dir_name[len(prefix):]
    return None if raw == HIVE_DEFAULT_PARTITION else unquote(raw)
