"""Files that tasks write and read in the shared folder, whatever store it is in."""

from __future__ import annotations

import re

from pyarrow import fs


def located(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a local path or a URI as Spark writes it."""
    if "://" not in uri:
        return fs.LocalFileSystem(), re.sub("^file:", "", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def attempt_file(folder: str, partition: int, attempt: int, ending: str) -> str:
    """A name that no other attempt of the task uses, so a retried or repeated task disturbs nothing."""
    return f"{folder}/part-{partition:06d}-{attempt}{ending}"
