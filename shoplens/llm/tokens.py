"""Token ids from a rank file, for jobs that only need some exact tokenizer."""

from __future__ import annotations

import base64
import os

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from shoplens.llm.bpe import WORDS
from shoplens.llm.rows import broadcast_file

RANK_FILE = "byte_bpe_50k.tiktoken"


class RankEncoder:
    """Encodes text with a rank file; special tokens are ordinary text."""

    def __init__(self, ranks: bytes):
        pairs = map(bytes.split, ranks.splitlines())
        self._library = tiktoken.Encoding(
            "ranks", pat_str=WORDS.pattern, mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs}, special_tokens={}
        )

    def encode_plain(self, text: str) -> bytes:
        """32-bit token ids of the whole text."""
        return np.array(self._library.encode_ordinary(text), dtype=np.int32).tobytes()


def rank_file(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The rank file for all tasks; by default the one in the folder ``TOKENIZER_DIR`` names."""
    return broadcast_file(spark, path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
