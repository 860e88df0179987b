"""Locate and read tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from shiftguard.errors import InvalidDataError, MissingInputError
from shiftguard.sources.location import Location

MAX_VOCABULARY_BYTES = 64 << 20


def vocabulary_path(filename: str, folder: str | None = None) -> str:
    """Return the path to ``filename`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Name the folder that holds {filename}, or set TOKENIZER_DIR"
        )
    return f"{folder.rstrip('/')}/{filename}"


def read_vocabulary(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file, which must be small enough to send to every task. Paths without a scheme are local."""
    location = Location(
        spark, path if ":/" in path else f"file:{os.path.abspath(path)}"
    ).require("vocabulary")
    file_row = (
        spark.read.format("binaryFile")
        .load(location.path)
        .filter(f"length <= {MAX_VOCABULARY_BYTES}")
        .first()
    )
    if file_row is None:
        raise InvalidDataError(
            f"The vocabulary at {path} is empty or larger than {MAX_VOCABULARY_BYTES} bytes"
        )
    return bytes(file_row.content)
