"""Write files with exact names from Spark tasks, since Spark's writers generate their own names."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import PurePosixPath
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from stakefile.operators.per_file import map_files
from stakefile.storage import SharedPath

# Files are staged here so that a lost executor leaves no partial files in the report directories.
STAGING_FOLDER = ".stakefile-drafts"
_BUFFER_BYTES = 1 << 16
_INVALID_PATH_MESSAGE = "cannot name a file inside the tree"


class FileTree:
    """A directory on shared storage, accessible from Spark tasks. Paths are relative to it."""

    def __init__(self, root: SharedPath) -> None:
        scheme, _, location = root.uri.partition(":")
        scheme = "s3" if scheme == "s3a" else scheme
        self.storage, self.base = fs.FileSystem.from_uri(
            f"{scheme}:{quote(location, safe='/:@')}"
        )

    def locate(self, path: str) -> str:
        """Resolve a file's full path. Paths come from data, so path traversal is rejected."""
        if "\0" in path or any(
            segment in ("", ".", "..") for segment in path.split("/")
        ):
            raise ValueError(f"{path!r} {_INVALID_PATH_MESSAGE}")
        return f"{self.base}/{path}"

    def open(self, path: str) -> pa.NativeFile:
        return self.storage.open_input_file(self.locate(path))

    @contextmanager
    def create(self, path: str) -> Iterator[pa.NativeFile]:
        """Write to a staging file unique to this attempt, then rename it to `path` on success."""
        final_path = self.locate(path)
        staging_path = f"{self.base}/{STAGING_FOLDER}/{uuid.uuid4().hex}"
        try:
            for file_path in (staging_path, final_path):
                self.storage.create_dir(posixpath.dirname(file_path))
            with self.storage.open_output_stream(
                staging_path, None, _BUFFER_BYTES
            ) as stream:
                yield stream
            self.storage.move(staging_path, final_path)
        except BaseException as error:
            with suppress(OSError):
                self.storage.delete_file(staging_path)
            if isinstance(error, OSError) and self._clashes(final_path):
                raise ValueError(
                    f"{path!r} {_INVALID_PATH_MESSAGE}: one name is a file and a folder"
                ) from error
            raise

    def write(self, path: str, content: bytes) -> None:
        with self.create(path) as stream:
            stream.write(content)

    def _clashes(self, full_path: str) -> bool:
        parent_paths = map(str, PurePosixPath(full_path).parents[:-1])
        info, *parent_infos = self.storage.get_file_info([full_path, *parent_paths])
        return info.type == fs.FileType.Directory or any(
            parent.is_file for parent in parent_infos
        )


def write_files(files: DataFrame, root: str) -> int:
    """Write each row's `content` to its `path` under `root` and return the file count."""
    tree = FileTree(SharedPath(files.sparkSession, root))

    def write_file(path: str, content: bytes) -> dict[str, int]:
        tree.write(path, content)
        return {"bytes": len(content)}

    return map_files(files, write_file, ["path", "content"], "bytes bigint").count()
