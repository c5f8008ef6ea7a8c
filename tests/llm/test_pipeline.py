"""End-to-end tests for the corpus pipeline with injected test documents. The credential is fake."""

import hashlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from groundtime.session import create_small_dataframe
from tests.helpers import assert_rows, link_tables, write_rows
from tests.llm.texts import generate_prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row int, doc int"
TOKEN = hashlib.sha1(b"made up").hexdigest()


def test_each_stage_affects_only_its_target_documents(spark, tiny_tables, tmp_path):
    question = pq.read_table(f"{tiny_tables}/benchmark.parquet")["text"][0].as_py()
    texts = {
        1000: generate_prose(20_000, "long"),
        1001: generate_prose(20_000, "long") + " One more sentence.",
        1002: "BUY!! NOW!! " * 90,
        1003: None,
        1004: "",
        1005: f"{generate_prose(200, 'leak')} {question}",
        1006: f'{generate_prose(100, "before")} token = "{TOKEN}" {generate_prose(100, "after")}',
        None: generate_prose(200, "no id"),
    }
    injected_rows = [
        {"doc_id": doc_id, "text": text, "score": "mine", "row": 1, "doc": 2}
        for doc_id, text in texts.items()
    ]
    base_rows = pq.read_table(f"{tiny_tables}/documents.parquet").to_pylist()
    input_dir = link_tables(tiny_tables, tmp_path / "in", without=("documents",))
    write_rows(
        tmp_path / "in/documents.parquet",
        [*base_rows, *injected_rows, injected_rows[0]],
        SCHEMA,
    )

    mix = corpus_pipeline.run(spark, input_dir, output_dir=str(tmp_path)).toPandas()
    *stage_outputs, _ = (
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    )
    assert [
        sorted(output[output.score == "mine"].doc_id.fillna(-1))
        for output in stage_outputs
    ] == [
        [-1, 1000, 1000, 1001, 1005, 1006],
        [-1, 1000, 1005, 1006],
        [-1, 1000, 1006],
        [-1, 1000, 1006],
    ]
    assert all(
        list(output) == [field.split()[0] for field in SCHEMA.split(", ")]
        for output in stage_outputs
    )
    high_quality = pd.read_parquet(f"{tiny_tables}/labels.parquet").query(
        "quality == 1"
    )
    assert high_quality.doc_id.isin(stage_outputs[0].doc_id).mean() > 0.97

    redacted = stage_outputs[3].set_index("doc_id")
    assert (
        redacted.text[1006] == texts[1006].replace(TOKEN, "[SECRET]")
        and redacted.text[1000] == texts[1000]
    )
    assert (redacted.n_chars == redacted.text.str.len()).all()
    assert set(mix.text) < set(redacted.text) and 0 < mix.epoch.max() <= 2


def test_every_stage_handles_empty_input(spark, tiny_tables):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, create_small_dataframe(spark, [], SCHEMA), tiny_tables).count()
            == 0
        )


@pytest.mark.parametrize(
    "name, kept",
    [
        ("near_dedup", [1, 3]),
        ("decontamination", [1, 2, 3, 3]),
        ("secrets", [1, 2, 3, 3]),
        ("mixing", [3, 3]),
    ],
)
def test_downstream_stages_handle_null_text_duplicates_and_column_name_collisions(
    spark, tiny_tables, name, kept
):
    texts = {1: None, 2: "", 3: generate_prose(60, "twice")}
    docs = create_small_dataframe(
        spark,
        [(n, texts[n], None, None, None, "mine", 1, 2) for n in (1, 2, 3, 3)],
        SCHEMA,
    )
    docs = docs.selectExpr(
        "*",
        *(
            f"'mine' AS {column}"
            for column in ("epoch", "target", "key", "fingerprint")
        ),
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, tiny_tables)
    epoch = 0 if name == "mixing" else "mine"
    assert_rows(
        result.select("doc_id", "text", "key", "epoch"),
        [(n, texts[n], "mine", epoch) for n in kept],
    )
    assert set(result.columns) ^ set(docs.columns) == (
        {"size", "target"} if name == "mixing" else set()
    )
