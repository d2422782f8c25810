"""Files in the cluster's shared storage, written and read by tasks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyarrow import fs
from pyspark.sql import DataFrame

_READERS = 20_000  # tasks that read one archive, at most
_RENAMES = 32  # at once, as an object store copies the file for each


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a path or as a URI that pyarrow knows."""
    if "://" not in uri and not uri.startswith("file:"):
        return fs.LocalFileSystem(), uri
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri)


def commit(folder: str, written: DataFrame) -> DataFrame:
    """Give the files of a finished job their final names.

    ``written`` is the stored manifest, with the columns ``temporary`` and
    ``name``.  It lists what successful tasks wrote; files of lost or repeated
    attempts are not in it and are removed with the temporary folder, which the
    job made.  Renaming can be repeated after a failure.
    """
    storage, path = open_folder(folder)

    def rename(row) -> None:
        if storage.get_file_info(f"{path}/{row.temporary}").type != fs.FileType.NotFound:
            storage.move(f"{path}/{row.temporary}", f"{path}/{row.name}")

    with ThreadPoolExecutor(_RENAMES) as pool:
        for _ in pool.map(rename, written.select("temporary", "name").toLocalIterator()):
            pass
    storage.delete_dir(f"{path}/_temporary")
    return written


def spread_files(manifest: DataFrame) -> DataFrame:
    """The manifest with about one file to a task.  The number of tasks is stated,
    as adaptive execution would take so small a table for the work of one."""
    return manifest.repartitionByRange(max(1, min(manifest.count(), _READERS)), "name")
