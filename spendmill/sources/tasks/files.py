"""List files in storage and apply a reader function to each one."""

import hashlib
import io
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem

Batches = Iterator[pa.RecordBatch]
Opener = Callable[[], BinaryIO]

# Takes the opener for one file and yields zero or more rows.
FileReader = Callable[[Opener], Iterator[dict]]

FILE_SCHEMA = pa.schema(
    [("object_name", pa.string()), ("last_modified", pa.timestamp("us"))]
)
ENTRY_SCHEMA = pa.schema(
    [*FILE_SCHEMA, ("size_bytes", pa.int64()), ("is_file", pa.bool_())]
)
DIGEST_SCHEMA = pa.schema(
    [*FILE_SCHEMA, ("size_bytes", pa.int64()), ("digest", pa.string())]
)

READ_SIZE = 1 << 20

# Rows per batch returned to Spark. Each row holds at most about one read's worth of data.
_ROWS_PER_BATCH = 32
_ENTRIES_PER_BATCH = 10_000


def list_entries(batches: Batches, folder: str, recursive: bool) -> Batches:
    """Expand each subfolder entry into its contents and pass file entries through unchanged."""
    fs, base_path = FileSystem.from_uri(folder)
    for batch in batches:
        yield batch.filter(batch["is_file"]).cast(ENTRY_SCHEMA)
        for name in (
            batch["object_name"].filter(pc.invert(batch["is_file"])).to_pylist()
        ):
            selector = FileSelector(
                f"{base_path}/{name}", allow_not_found=bool(name), recursive=recursive
            )
            entries = (
                {
                    "object_name": info.path.removeprefix(f"{base_path}/"),
                    "last_modified": info.mtime,
                    "size_bytes": info.size,
                    "is_file": info.is_file,
                }
                for info in fs.get_file_info(selector)
            )
            for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(list(entry_batch), ENTRY_SCHEMA)


def read_each(batches: Batches, read: FileReader, schema: pa.Schema) -> Batches:
    """Apply `read` to each file and batch its rows, adding the file name and modification time."""
    rows = []
    for metadata, opener in _iter_file_openers(batches):
        for row in read(opener):
            rows.append(metadata | row)
            if len(rows) == _ROWS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows = []
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_digest(opener: Opener) -> Iterator[dict]:
    """Yield the file's size and SHA-256 digest, or nothing if the file no longer exists."""
    digest, size = hashlib.sha256(), 0
    try:
        with opener() as stream:
            while chunk := stream.read(READ_SIZE):
                digest.update(chunk)
                size += len(chunk)
    except FileNotFoundError:
        return
    yield {"size_bytes": size, "digest": digest.hexdigest()}


def _iter_file_openers(batches: Batches) -> Iterator[tuple[dict, Opener]]:
    """Yield each file's metadata and an opener that uses `folder` if set, otherwise `content`."""
    get_filesystem = cache(FileSystem.from_uri)
    for batch in batches:
        for entry in batch.to_pylist():
            if folder := entry.pop("folder", None):
                fs, base_path = get_filesystem(folder)
                path = f"{base_path}/{entry['object_name']}"
                yield entry, partial(fs.open_input_stream, path, None, READ_SIZE)
            else:
                yield entry, partial(_open_content, entry.pop("content"))


def _open_content(content: bytes | None) -> BinaryIO:
    if content is None:
        raise FileNotFoundError("the file vanished after it was listed")
    return io.BytesIO(content)
