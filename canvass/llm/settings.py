"""Settings shared by the corpus jobs and the pipeline."""

import os

from pyspark.sql import Column
from pyspark.sql.functions import col, crc32

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# A document with at least this score counts as toxic.
TOXICITY_THRESHOLD = 0.7


def tokenizer_path(filename: str) -> str:
    """Return the path of a file in the directory set by the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a tokenizer file, or set TOKENIZER_DIR to the folder of {filename}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def held_out() -> Column:
    """Return a predicate for the third of document IDs held out from training for evaluation."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
