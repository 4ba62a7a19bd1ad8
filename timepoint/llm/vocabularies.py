"""Locate tokenizer files and broadcast them to executors."""

import os
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"

Built = TypeVar("Built")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(folder, name)


def make_cached_loader(
    spark: SparkSession, path: str, factory: Callable[[str], Built]
) -> Callable[[], Built]:
    """Return an executor-side loader that calls `factory` on a tokenizer file's contents and caches the result.

    The file is broadcast, so it only needs to exist on the driver. Python workers keep broadcast values between
    tasks, so the tokenizer and its internal caches are reused.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def load() -> Built:
        if "built" not in broadcast.value:
            # Each task has one core, and every extra tokenizer thread would use additional memory.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            broadcast.value["built"] = factory(broadcast.value["definition"])
        return broadcast.value["built"]

    return load
