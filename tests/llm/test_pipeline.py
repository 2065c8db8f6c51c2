"""End-to-end tests that the packed sequences reflect every pipeline stage."""

from __future__ import annotations

from collections import defaultdict
from pathlib import Path

import numpy as np
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from milepost.llm.queries import END_ID, get_tokenizer_path
from milepost.scratch import materialize_result, get_shared_dir
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, TextGenerator, documents
from tests.llm.test_toxicity import INSULTS
from tests.support import make_df


def write_corpus(spark, data_dir: Path, rows: list, labels: list, items: list) -> str:
    tables = {
        "documents": documents(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": make_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": make_df(spark, items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_pipeline_filters_masks_and_packs_documents(spark, tmp_path, monkeypatch):
    generator = TextGenerator(16)
    clean_docs = {i: generator.prose(150) for i in range(200)}
    toxic_docs = {
        i: generator.edited(generator.prose(150), 5, INSULTS) for i in range(200, 260)
    }
    benchmark_item = generator.prose(30)
    # The email address is synthetic.
    injected_docs = {
        300: clean_docs[0],
        301: generator.edited(clean_docs[1], 1),
        302: f"{generator.prose(90)} {benchmark_item}",
        303: "ask me@mail.example",
    }
    labels = [(i, int(i in toxic_docs)) for i in range(10, 250)]
    rows = [*(clean_docs | toxic_docs | injected_docs).items(), *EDGE_CASE_DOCUMENTS]
    data_dir = write_corpus(spark, tmp_path, rows, labels, [(1, benchmark_item)])

    stage_outputs = []

    def capture_stage_output(session, compute):
        stage_outputs.append(materialize_result(session, compute))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize_result", capture_stage_output)
    scratch_dir = Path(get_shared_dir(spark))
    existing_step_dirs = set(scratch_dir.glob("*/step-*"))
    token_ids_by_doc = defaultdict(list)
    for chunk in (
        corpus_pipeline.run(spark, data_dir).orderBy("sequence_id", "offset").collect()
    ):
        token_ids_by_doc[chunk.doc_id] += np.frombuffer(chunk.ids, "<u2").tolist()

    assert len(set(scratch_dir.glob("*/step-*")) - existing_step_dirs) == len(
        corpus_pipeline.STAGES
    )
    assert [len(rows) - docs_df.count() for docs_df in stage_outputs[:-1]] == [
        60,
        63,
        64,
        64,
    ]
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    assert all(docs_df.dtypes == input_df.dtypes for docs_df in stage_outputs[:-1])
    assert stage_outputs[-2].filter("doc_id = 303").first().n_chars == len(
        "ask <EMAIL>"
    )
    assert set(token_ids_by_doc) == {*clean_docs, 303, *dict(EDGE_CASE_DOCUMENTS)}
    encode = Tokenizer.from_file(get_tokenizer_path()).encode
    for doc_id, text in (clean_docs | {303: "ask <EMAIL>", 9001: ""}).items():
        assert token_ids_by_doc[doc_id] == [
            *encode(text, add_special_tokens=False).ids,
            END_ID,
        ]


def test_no_documents(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [], [])).collect()
        == []
    )
