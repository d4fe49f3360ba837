from __future__ import annotations

import corpus_pipeline
from caseline.llm.bpe import decode_ids
from caseline.llm.queries import BPE_RANKS_FILE
from caseline.llm.vocabulary import resolve_vocabulary_file
from caseline.session import materialize
from tests.llm.corpus import (
    assert_preserves_input_columns,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows


def write_tables(spark, data_dir, docs, labels, items) -> None:
    documents = with_conflicting_columns(
        table(spark, docs).selectExpr("*", "bigint(length(text)) AS n_chars")
    )
    documents.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    clean = [(n, generate_text(n, 60)) for n in range(12)]
    clean += [(None, generate_text(12, 60)), (13, generate_text(13, 30_000))]
    low_quality = [
        (n, generate_text(n, 60).replace(" ", "$$$ ")) for n in range(20, 28)
    ] + [(28, None), (29, "")]
    duplicates = [(30, generate_text(0, 58)), clean[1]]
    contaminated = [(40, f"{generate_text(40, 30)} {generate_text(99, 10)}")]
    # The email address is synthetic.
    pii_docs = [(50, f"{generate_text(50, 40)} someone@mail.example.com")]
    labels = [(n, 1) for n in range(8)] + [(n, 0) for n in range(20, 26)]
    docs = clean + low_quality + duplicates + contaminated + pii_docs
    write_tables(spark, tmp_path, docs, labels, [(1, generate_text(99, 15))])

    outputs = {}

    def materialize_spy(df, name):
        outputs[name] = materialize(df, name)
        return outputs[name]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_spy)
    encoded = corpus_pipeline.run(spark, str(tmp_path))

    assert [df.count() - len(clean) for df in outputs.values()] == [4, 2, 1, 1, 1]
    input_dtypes = spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
    assert all(df.dtypes == input_dtypes for df in list(outputs.values())[:-1])
    sanitised = outputs["pii"].collect()
    assert all(row.n_chars == len(row.text) for row in sanitised)
    assert_preserves_input_columns(sanitised)
    decoded = decode_ids(
        encoded.filter("round_trip"), resolve_vocabulary_file(BPE_RANKS_FILE)
    )
    expected = [*clean, (50, f"{generate_text(50, 40)} [EMAIL]")]
    assert_same_rows(
        decoded.selectExpr("doc_id", "string(decoded)").collect(), expected
    )


def test_masks_identifying_term_in_document_without_duplicates(spark, tmp_path):
    clean = [(n, generate_text(n, 60, 200)) for n in range(40)]
    low_quality = [
        (n, generate_text(n, 60).replace(" ", "$$$ ")) for n in range(40, 46)
    ]
    # The name and email address are synthetic.
    pii_docs = [(50, f"{generate_text(50, 60, 200)} Zyx someone@mail.example.com")]
    labels = [(n, 1) for n, _ in clean] + [(n, 0) for n, _ in low_quality]
    write_tables(
        spark,
        tmp_path,
        clean + low_quality + pii_docs,
        labels,
        [(1, generate_text(99, 15))],
    )

    encoded = corpus_pipeline.run(spark, str(tmp_path))

    decoded = decode_ids(encoded, resolve_vocabulary_file(BPE_RANKS_FILE))
    expected = [*clean, (50, f"{generate_text(50, 60, 200)} [REMOVED] [EMAIL]")]
    assert_same_rows(
        decoded.selectExpr("doc_id", "string(decoded)").collect(), expected
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    write_tables(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
