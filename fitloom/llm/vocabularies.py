"""Locate and read public tokenizer files."""

import base64
import os
from pathlib import Path


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path to `name` in `directory`, which defaults to `$TOKENIZER_DIR`.

    The file is only needed on the machine that submits the job; executors receive its contents.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(directory) / name


def read_pieces(path: Path | str) -> list[bytes]:
    """Read the tokens from a rank file, where each line starts with a base64-encoded token."""
    lines = Path(path).read_bytes().splitlines()
    return [
        token for line in lines if (token := base64.b64decode(line.partition(b" ")[0]))
    ]
