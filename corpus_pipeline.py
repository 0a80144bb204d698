"""Prepare raw documents for training: filter toxic text, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns. Null and empty texts are treated as clean and as
duplicates of each other, so only the one with the smallest id is kept. Identical rows are
deduplicated, null ids sort last when breaking ties, and empty input produces empty output.

    python corpus_pipeline.py /data/corpus /data/out/tokens
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from canvass.llm.bpe import encode_documents
from canvass.llm.decontamination import drop_contaminated
from canvass.llm.exact_dedup import drop_exact_duplicates
from canvass.llm.jaccard import drop_near_duplicates
from canvass.llm.settings import (
    BYTE_TOKENIZER,
    TOXICITY_THRESHOLD,
    held_out,
    tokenizer_path,
)
from canvass.llm.storage import store
from canvass.llm.toxicity import drop_toxic, fit_toxicity
from canvass.session import build_session, new_checkpoint_path
from canvass.sources.filesystem import ManagedFolders
from canvass.sources.tables import ParquetFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled neighbours."""
    labels = ParquetFolder(spark, sf_dir).read("labels")
    return drop_toxic(
        docs, fit_toxicity(docs, labels.filter(~held_out())), TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, ignoring whitespace differences and keeping the first of each."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that contain a benchmark item."""
    return drop_contaminated(docs, ParquetFolder(spark, sf_dir).read("benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and the decoded text."""
    return encode_documents(docs, tokenizer_path(BYTE_TOKENIZER), verify=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, checkpointing each output to Parquet for the next stage."""
    docs = ParquetFolder(spark, sf_dir).read("documents")
    checkpoints = ManagedFolders(spark)
    previous_dir = ""
    for name, stage in STAGES:
        checkpoint_dir = new_checkpoint_path(spark, name)
        docs = store(stage(spark, docs, sf_dir), checkpoint_dir)
        checkpoints.add(checkpoint_dir)
        checkpoints.discard(previous_dir)
        previous_dir = checkpoint_dir
    return docs


if __name__ == "__main__":
    source, output = sys.argv[1:]
    run(build_session("corpus pipeline"), source).write.parquet(output)
