from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import generate_text, replace_words, table
from tests.support import collect_multiset

ITEM = generate_text(30, 1)
TEXT = generate_text(200, 2)
ROWS = [
    *[(1, None), (2, ""), (3, "12 34")],
    *[(10, TEXT), (11, TEXT.capitalize()), (12, replace_words(TEXT, 2, 0))],
    *[
        (20, f"{generate_text(50, 3)} {ITEM}"),
        (21, generate_text(40, 4)),
        (21, generate_text(40, 4)),
    ],
    *[(None, generate_text(40, 5)), (22, generate_text(30_000, 6))],
]


def write_corpus(data_dir, rows):
    labels = [None if doc_id == 22 else "xx" for doc_id, _ in rows]
    pq.write_table(table(rows, lang=labels), data_dir / "documents.parquet")
    pq.write_table(
        table([(1, ITEM)]).rename_columns({"doc_id": "item_id"}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_each_stage_receives_previous_stage_output(spark, tmp_path, monkeypatch):
    inputs = []

    def spy_on(stage_fn):
        def wrapper(spark, docs, data_dir):
            inputs.append((docs.columns, Counter(row.doc_id for row in docs.collect())))
            return stage_fn(spark, docs, data_dir)

        return wrapper

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    packed = corpus_pipeline.run(spark, write_corpus(tmp_path, ROWS))
    assert all(columns == inputs[0][0] for columns, _ in inputs)
    dropped_ids = [
        sorted((before - after).elements())
        for (_, before), (_, after) in zip(inputs, inputs[1:])
    ]
    assert dropped_ids == [[1, 2, 3], [10, 21], [12], [20]]
    assert collect_multiset(packed.filter("piece = 0"), "doc_id") == Counter(
        [(11,), (21,), (22,), (None,)]
    )


def test_deletes_intermediate_output_after_next_write_and_preserves_input(
    spark, tmp_path, monkeypatch
):
    files, exists_by_stage = [], []

    def passthrough_stage(spark, docs, data_dir):
        files.append(Path(urlparse(docs.inputFiles()[0]).path))
        exists_by_stage.append([file.exists() for file in files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", passthrough_stage)] * 4)
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, ROWS)).count() == len(ROWS)
    assert exists_by_stage[-1] == [True, False, False, True]
    assert [file.exists() for file in files] == [True, False, False, False]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).isEmpty()
