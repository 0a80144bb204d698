"""Corpus pipeline tests. All texts, including the insults, are synthetic."""

from tokenizers import Tokenizer

import corpus_pipeline
from canvass.llm.storage import Scratch, store
from canvass.sources import filesystem
from canvass.sources.stores import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_retained_rows,
    make_documents,
    apply_random_edits,
    random_text,
)
from tests.llm.test_toxicity import EXAMPLES, LABELS
from tests.support.compare import assert_same_rows, to_sorted_tuples

ITEM = random_text("item", 25)
ARTICLE = random_text("article", 200)


def write_inputs(spark, data_dir, rows, labels, benchmark_items):
    make_documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    create_small_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    benchmark = create_small_dataframe(
        spark, benchmark_items, "item_id long, text string"
    )
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_rows(spark, tmp_path, byte_tokenizer):
    dropped_by_stage = {
        "toxicity": [(20, f"{ARTICLE} snarfle vexwit"), *EXAMPLES[::5]],
        "exact_dedup": [
            (22, ARTICLE.replace(" ", "\n")),
            *(EDGE_CASE_ROWS[i] for i in (0, 3, 5, 7)),
        ],
        "ngram_jaccard_join": [
            (23, apply_random_edits(ARTICLE, 2, 0)),
            EDGE_CASE_ROWS[4],
        ],
        "benchmark_decontamination": [
            (24, f"{random_text(-1, 50)} {apply_random_edits(ITEM, 2, 0)} and more")
        ],
    }
    rows = [
        *EXAMPLES,
        *EDGE_CASE_ROWS,
        (21, ARTICLE),
        *(cases[0] for cases in dropped_by_stage.values()),
    ]
    data_dir = write_inputs(spark, tmp_path, rows, LABELS, [(1, ITEM)])
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = store(stage(spark, docs, data_dir), f"{data_dir}/{name}")
        for row in dropped_by_stage[name]:
            rows.remove(row)
        assert_retained_rows(docs, rows)
    hf_tokenizer = Tokenizer.from_file(byte_tokenizer)
    encoded = to_sorted_tuples(encode(spark, docs, data_dir).select("doc_id", "ids"))
    decoded = [(doc_id, hf_tokenizer.decode(ids)) for doc_id, ids in encoded]
    assert_same_rows(decoded, rows)


def test_empty_tables_pass_through_every_stage(spark, tmp_path, byte_tokenizer):
    assert (
        to_sorted_tuples(
            corpus_pipeline.run(spark, write_inputs(spark, tmp_path, [], [], []))
        )
        == []
    )


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Scratch(spark) as scratch:
        files = scratch.store(spark.range(5)).inputFiles()
        assert all(filesystem.exists(spark, file) for file in files)
    assert files and not any(filesystem.exists(spark, file) for file in files)
