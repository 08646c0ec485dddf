"""Hand packages to the regulator from tasks, and keep a receipt for each."""

from __future__ import annotations

import io
import shutil
import urllib.parse
import urllib.request
import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any, BinaryIO, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakefile.functions.layout import MIB
from stakefile.operators.per_file import map_files
from stakefile.operators.skew import broadcast_if_small
from stakefile.runtime import checkpoint_to_storage, get_task_count
from stakefile.sinks.files import FileTree
from stakefile.sinks.tables import Table


class Package(NamedTuple):
    """A package's manifest fields. `package_id` differs between two filings under one path."""

    package_path: str
    package_id: str
    package_name: str
    size: int
    chunk_size: int
    off_set: int


# Sends one package and gives the receiver's reply. It raises OSError if the package did not arrive.
Transport = Callable[[Package, BinaryIO], str]

RECEIPT_SCHEMA = """
    package_path string, package_id string, package_name string, size bigint, chunk_size bigint,
    off_set bigint, status string, reply string, attempt_no int
"""


class _NoRedirectHandler(urllib.request.HTTPRedirectHandler):
    """A redirect would be followed without the package, but with the credentials."""

    def redirect_request(self, *_: Any) -> None:
        return None


@dataclass(frozen=True)
class HttpEndpoint:
    """Posts a package as a multipart form, streaming it so that its size does not matter.

    Only a 2xx reply from `url` itself counts as arrival.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 300

    def __call__(self, package: Package, content: BinaryIO) -> str:
        boundary = uuid.uuid4().hex
        form = {
            "packageName": package.package_name,
            "size": package.size,
            "chunkSize": package.chunk_size,
            "offSet": package.off_set,
        }
        part = f"--{boundary}\r\nContent-Disposition: form-data; name="
        head = "".join(
            f'{part}"{name}"\r\n\r\n{value}\r\n' for name, value in form.items()
        )
        head += (
            f'{part}"file"; filename="{urllib.parse.quote(package.package_name)}"\r\n'
        )
        start = f"{head}Content-Type: application/zip\r\n\r\n".encode()
        end = f"\r\n--{boundary}--\r\n".encode()

        def body() -> Iterator[bytes]:
            yield start
            while chunk := content.read(MIB):
                yield chunk
            yield end

        headers = {
            **self.headers,
            "Content-Type": f"multipart/form-data; boundary={boundary}",
            "Content-Length": str(len(start) + package.size + len(end)),
            "Idempotency-Key": package.package_id,
        }
        request = urllib.request.Request(self.url, body(), headers, method="POST")
        opener = urllib.request.build_opener(_NoRedirectHandler)
        with opener.open(request, timeout=self.timeout_seconds) as response:
            return response.read().decode(errors="replace")


@dataclass(frozen=True)
class DropFolder:
    """Puts a package into a folder from which a transfer gateway collects it."""

    tree: FileTree

    def __call__(self, package: Package, content: BinaryIO) -> str:
        with self.tree.create(package.package_path) as stream:
            shutil.copyfileobj(content, stream, MIB)
            if stream.tell() != package.size:
                raise OSError(
                    f"read {stream.tell()} bytes, but the manifest says {package.size}"
                )
        return f"{package.size} bytes wait in the drop folder"


def upload_packages(
    packages: DataFrame,
    stored_in: FileTree | DataFrame,
    send: Transport,
    receipts_path: str,
    connections: int | None = None,
) -> DataFrame:
    """Send the packages that have no receipt for success yet, and give each one's last receipt.

    `packages` is checkpointed and has the columns of `Package`. Their bytes are `stored_in` a tree,
    or in a table of `path` and `content`. At most `connections` tasks send at the same time.

    `status` is `handed_over`, `in_drop_folder`, which does not keep a later run from really
    sending, or `failed`, which the next run tries again. A lost task sends its packages again, so
    the receiver must take a repeated `package_id` as one.
    """
    receipts = Table(packages.sparkSession, receipts_path, RECEIPT_SCHEMA)
    identity = ["package_path", "package_id"]
    attempt_no = receipts.progress.get("attempt_no", 0) + 1
    success = "in_drop_folder" if isinstance(send, DropFolder) else "handed_over"
    tree = stored_in if isinstance(stored_in, FileTree) else None

    def deliver(fields: dict[str, Any], content: bytes | None) -> dict[str, Any]:
        package = Package(**fields)
        try:
            with (
                tree.open(package.package_path) if tree else io.BytesIO(content)
            ) as data:
                return {"status": success, "reply": send(package, data)}
        except (OSError, HTTPException) as error:
            return {"status": "failed", "reply": str(error)}

    done = receipts.read().filter(f"status IN ('handed_over', '{success}')")
    due = packages.join(done, identity, "left_anti").select(*Package._fields)
    if tree:
        tasks = connections or get_task_count(packages.sparkSession)
        due = due.repartition(tasks, "package_path").selectExpr(
            "*", "binary(NULL) AS content"
        )
    else:
        due = _join_content(due, stored_in)
        due = due.coalesce(connections) if connections else due
    due = due.withColumn("fields", F.struct(*Package._fields))
    returns = "status string, reply string"
    outcomes = map_files(due, deliver, ["fields", "content"], returns, Package._fields)
    receipts.append(
        outcomes.withColumn("attempt_no", F.lit(attempt_no)), attempt_no=attempt_no
    )
    return (
        receipts.read()
        .join(packages, identity, "left_semi")
        .selectExpr(
            "*", f"max(attempt_no) OVER (PARTITION BY {', '.join(identity)}) AS last_no"
        )
        .filter("attempt_no = last_no")
        .drop("last_no")
    )


def _join_content(due: DataFrame, files: DataFrame) -> DataFrame:
    """A list that is measured to be small goes to the bytes, which are then not shuffled."""
    listed = broadcast_if_small(checkpoint_to_storage(due)) or due.limit(0)
    return files.selectExpr("path AS package_path", "content").join(
        listed, "package_path"
    )
