"""Write arrays to shared storage from one task and memory-map them from others."""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Mapping
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from trackpulse.session import new_work_dir
from trackpulse.sources.filesystem import exists, qualify_path

# Linux limits each process to about 65,000 memory mappings.
_MAPPINGS_KEPT = 8_000


def resolve_array_folder(spark: SparkSession, folder: str | None, job: str) -> str:
    """Return the URI of ``folder``, which must not exist. Defaults to a new shared work directory."""
    if folder and exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    return qualify_path(spark, folder or new_work_dir(spark, job))


def save_arrays(uri: str, arrays: Mapping[str, np.ndarray | pa.Array]) -> None:
    """Write named arrays, which may differ in length, to a single Arrow file.

    The write is atomic, so it is safe if the task fails or runs more than once.
    """
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(values)], values)
            for name, values in arrays.items()
        }
    )
    filesystem, path = _locate(uri)
    folder = path.rsplit("/", 1)[0]
    filesystem.create_dir(folder)
    staging_path = f"{folder}/_staging-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(staging_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(staging_path, path)


def memory_map_arrays(uri: str) -> dict[str, pa.Array]:
    """Memory-map a file's arrays so that all workers on a machine share the same pages.

    Files on a mounted volume are mapped in place. For any other storage, each executor downloads
    its own copy to the ``SparkFiles`` root directory on first use.
    """
    filesystem, path = _locate(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        local_path = os.path.join(
            SparkFiles.getRootDirectory(), hashlib.sha256(uri.encode()).hexdigest()
        )
        if not os.path.exists(local_path):
            staging_path = f"{local_path}-{uuid.uuid4().hex}"
            fs.copy_files(path, staging_path, source_filesystem=filesystem)
            os.replace(staging_path, local_path)
        path = local_path
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values for name in batch.column_names}


class ShardFiles:
    """The numbered shard files in a folder, each memory-mapped lazily on first access."""

    def __init__(self, folder: str):
        self.folder = folder
        self._kept: dict[int, dict[str, pa.Array]] = {}

    def save(self, shard: int, arrays: Mapping[str, np.ndarray | pa.Array]) -> None:
        """Write a shard's arrays."""
        save_arrays(self._uri(shard), arrays)

    def __getitem__(self, shard: int) -> dict[str, pa.Array]:
        if shard not in self._kept:
            if len(self._kept) >= _MAPPINGS_KEPT:
                self._kept.popitem()
            self._kept[shard] = memory_map_arrays(self._uri(shard))
        return self._kept[shard]

    def __reduce__(self) -> tuple:
        """Exclude cached memory mappings when pickling for a task."""
        return ShardFiles, (self.folder,)

    def _uri(self, shard: int) -> str:
        return f"{self.folder}/shard-{shard:06d}.arrow"


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(uri, safe=":/@")))
