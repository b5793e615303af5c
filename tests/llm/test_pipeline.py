"""End-to-end pipeline tests on a corpus seeded with bad rows for each filter stage."""

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from deedmill.llm.__main__ import main
from deedmill.llm.tables import read_table
from deedmill.workspace import materialize_as_parquet
from tests.compare import assert_same_rows, fail_first_attempt
from tests.llm import corpora
from tests.llm.corpora import BENCHMARK_ROWS, make_low_quality_text, make_prose

CLEAN_ROWS = [(doc_id, make_prose(doc_id, 60 + 40 * doc_id)) for doc_id in range(30)]
BAD_ROWS_BY_STAGE = {
    "quality_classifier": [
        (doc_id, make_low_quality_text(doc_id)) for doc_id in range(30, 45)
    ],
    "exact_dedup": [(50, CLEAN_ROWS[0][1].replace(". ", ".\n")), CLEAN_ROWS[1]],
    "simhash_near_dedup": [(51, CLEAN_ROWS[29][1] + " Edited.")],
    "benchmark_decontamination": [(52, f"{make_prose(52)} {BENCHMARK_ROWS[0][1]}")],
}


def test_each_stage_drops_its_bad_rows_despite_task_retries(
    spark, tmp_path, tokenizer_path
):
    remaining_bad_rows = dict(BAD_ROWS_BY_STAGE)
    labels = [(doc_id, int(doc_id < 30)) for doc_id in range(45)]
    corpus_dir = corpora.write_corpus(
        tmp_path, sum(remaining_bad_rows.values(), CLEAN_ROWS), BENCHMARK_ROWS, labels
    )
    docs = read_table(spark, corpus_dir, "documents")
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        del remaining_bad_rows[name]
        docs = materialize_as_parquet(
            stage(spark, fail_first_attempt(docs), corpus_dir)
        )
        assert_same_rows(
            docs,
            corpora.build_documents_table(sum(remaining_bad_rows.values(), CLEAN_ROWS)),
        )

    token_ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for segment in (
        pack_stage(spark, fail_first_attempt(docs), corpus_dir)
        .orderBy("start")
        .collect()
    ):
        token_ids_by_doc[segment.doc_id] += np.frombuffer(segment.ids, "<u4").tolist()
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == dict(CLEAN_ROWS)


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    texts = corpora.edge_case_texts()
    corpus_dir = corpora.write_corpus(
        tmp_path, [*texts.items(), (None, make_prose("no id"))], BENCHMARK_ROWS
    )
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, corpus_dir).select("doc_id").collect()
    }
    blank_ids = {
        doc_id for doc_id, text in texts.items() if not (text or "").encode().split()
    }
    longest_id = max(texts, key=lambda doc_id: len(texts[doc_id] or ""))
    assert (
        packed_ids & blank_ids == {min(blank_ids)} and {longest_id, None} <= packed_ids
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()


def test_cli_runs_single_operator(spark, tmp_path):
    main(
        [
            "exact_dedup",
            corpora.write_corpus(tmp_path, [(1, "a"), (2, "a")]),
            f"{tmp_path}/out",
        ]
    )
    output_df = spark.read.parquet(f"{tmp_path}/out")
    assert_same_rows(output_df.select("doc_id", "kept"), [(1, True), (2, False)])
