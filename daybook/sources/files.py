"""File utilities that work on any Hadoop-compatible file system configured for the cluster."""

import os
import random
import time
import uuid
from functools import cached_property

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    """Look up a class by fully qualified name, avoiding a classpath search for each dot in an attribute chain."""
    return getattr(spark._jvm, name)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class FileStore:
    """The file system for ``path``, resolved once and reused across operations.

    On a locally mounted file system, directories under ``path`` are accessed directly to avoid JVM round trips.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = path
        self._file_system = resolve_hadoop_path(spark, path)[0]
        self._path = _get_java_class(spark, "org.apache.hadoop.fs.Path")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        if local_path := self._mounted(path):
            return os.path.exists(local_path)
        return self._file_system.exists(self._path(path))

    def list_names(self, folder: str) -> list[str]:
        """Return the sorted, non-hidden names directly under ``folder``, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        if local_path := self._mounted(folder):
            return sorted(
                name for name in os.listdir(local_path) if not name.startswith(".")
            )
        statuses = self._file_system.listStatus(self._path(folder))
        # Fetch all paths from the JVM as one string to avoid several round trips per entry.
        paths = _get_java_class(
            self._spark, "org.apache.hadoop.fs.FileUtil"
        ).stat2Paths(statuses)
        listing = (
            _get_java_class(self._spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith("."))

    def make_folder(self, folder: str) -> None:
        """Create ``folder`` and its parents if they do not exist."""
        if local_path := self._mounted(folder):
            os.makedirs(local_path, exist_ok=True)
        else:
            self._file_system.mkdirs(self._path(folder))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` into an existing directory. If ``target`` exists, behavior depends on the file system."""
        local_source = self._mounted(source)
        local_target = self._mounted(target)
        # Rename single files through Hadoop, which also moves their checksum files.
        if local_source and local_target and os.path.isdir(local_source):
            os.rename(local_source, local_target)
        elif not self._file_system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    @cached_property
    def _mounted_root(self) -> str | None:
        return get_mounted_path(self._spark, self._root)

    def _mounted(self, path: str) -> str | None:
        if path.startswith(f"{self._root}/") and self._mounted_root:
            return self._mounted_root + path.removeprefix(self._root)
        return None


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so it resolves the same way in any context."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def get_mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or None if it is only accessible through Hadoop."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    return FileStore(spark, path).exists(path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob ``pattern``."""
    file_system, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(hadoop_path))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """See :meth:`FileStore.list_names`."""
    return FileStore(spark, folder).list_names(folder)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, which must not already exist."""
    store = FileStore(spark, target)
    store.make_folder(target.rpartition("/")[0])
    if store.exists(target):
        raise FileExistsError(target)
    store.rename(source, target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file atomically."""
    folder = path.rpartition("/")[0]
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, temp_path)
    stream = file_system.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Like :func:`write_text`, but exactly one of several concurrent writers with different content succeeds.

    The others raise ``FileExistsError``. This holds even where a rename overwrites, as on an object store,
    because the writers first reach consensus on the content and then all write the same value.
    """
    store, (folder, _, name) = FileStore(spark, path), path.rpartition("/")
    if store.exists(path):
        raise FileExistsError(path)
    agreed_text = _reach_consensus(spark, f"{folder}/.{name}.ballots", text)
    try:
        write_text(spark, path, agreed_text)
    except OSError:
        if not store.exists(path):
            raise
    if agreed_text != text:
        raise FileExistsError(path)


def _reach_consensus(spark: SparkSession, folder: str, text: str) -> str:
    """Return the value agreed on by all callers sharing ``folder``, using Disk Paxos (Gafni and Lamport, 2003).

    A caller announces a ballot, votes for the value of the latest vote (or its own if there is none), and returns
    if no higher ballot has been announced. No path is written twice, and a crashed caller never blocks others.
    The store only needs to provide list-after-write consistency.
    """
    store = FileStore(spark, folder)
    while True:
        ballot = f"{len(store.list_names(folder)):06d}-{uuid.uuid4().hex}"
        store.make_folder(f"{folder}/{ballot}.announced")
        votes = [name for name in store.list_names(folder) if name.endswith(".vote")]
        proposal = read_text(spark, f"{folder}/{votes[-1]}") if votes else text
        write_text(spark, f"{folder}/{ballot}.vote", proposal)
        if store.list_names(folder)[-1].startswith(ballot):
            return proposal
        time.sleep(random.random())
