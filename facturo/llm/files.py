"""Binary files in the shared folder, written and read by tasks."""

from __future__ import annotations

import re

from pyarrow import fs


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a folder's URI (local, HDFS, S3, GCS, ...) to a file system and the path there."""
    uri = re.sub(r"^file:/+", "file:///", uri)
    return fs.FileSystem.from_uri(uri if "://" in uri else f"file://{uri}")
