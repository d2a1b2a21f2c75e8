"""Locates and reads tokenizer files."""

import os
from pathlib import Path

WORD_BPE_FILE = "word_bpe_49k.json"
BYTE_BPE_FILE = "byte_bpe_multi_50k.tiktoken"


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file, resolving relative paths against `$TOKENIZER_DIR`.

    Only the driver reads the file. Executors receive its contents with their tasks.
    """
    return (Path(os.environ.get("TOKENIZER_DIR", "")) / path).read_bytes()
