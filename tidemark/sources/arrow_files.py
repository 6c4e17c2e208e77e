"""File system access for code running in Python workers, where no SparkSession is available."""

from __future__ import annotations

import os
import re
from urllib.parse import quote

from pyarrow import fs

_SCHEME_PATTERN = r"[a-z][a-z0-9+.-]*://"


def open_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and a path within it."""
    uri = re.sub(r"\Afile:/*", "/", uri).rstrip("/")
    if not re.match(_SCHEME_PATTERN, uri):
        return fs.LocalFileSystem(), os.path.abspath(uri)
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@="))
