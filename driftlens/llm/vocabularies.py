"""Read public tokenizer vocabulary files on the driver, for distribution to the executors."""

import base64
import os
from pathlib import Path

from pyspark.sql import SparkSession

from driftlens import storage

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
DEFAULT_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition in the format of the ``tokenizers`` library."""
    return _read_text_file(path, DEFAULT_TOKENIZER)


def read_pieces(path: str | None = None) -> list[bytes]:
    """Read the token bytes from a tiktoken rank file, which has a Base64 token and rank per line."""
    return [
        base64.b64decode(line.split()[0])
        for line in _read_text_file(path, DEFAULT_PIECES_FILE).splitlines()
    ]


def _read_text_file(path: str | None, default_filename: str) -> str:
    """Read a text file from a local path or a URL on any file system that Spark supports."""
    if path is None:
        if TOKENIZER_DIR_ENV_VAR not in os.environ:
            raise ValueError(
                f"pass the path of {default_filename}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
            )
        path = storage.join(os.environ[TOKENIZER_DIR_ENV_VAR], default_filename)
    if "://" in path:
        return storage.read_text(SparkSession.active(), path)
    return Path(path).read_text("utf-8")
