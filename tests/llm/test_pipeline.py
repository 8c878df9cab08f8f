import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flightbook.llm.sentence_pieces import load_model
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
)

QUESTION = generate_text("question", 30)


def write_input_dir(path, rows):
    pq.write_table(table(rows), path / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), path / "benchmark.parquet"
    )
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    languages = list(SYLLABLES) * 15
    clean_rows = [
        (n, generate_text(n, 400, lang), lang) for n, lang in enumerate(languages)
    ]
    # The email address is synthetic.
    pii_text = f"{generate_text('private', 80)} ann@example.org"
    dirty_rows = [
        (100, "Съешь же ещё этих мягких булок"),
        (101, clean_rows[0][1].upper()),
        (102, clean_rows[1][1] + " do"),
        (103, f"{generate_text('leak', 100)} {QUESTION}"),
        (104, pii_text),
        (105, None),
    ]
    result = corpus_pipeline.run(
        spark, write_input_dir(tmp_path, clean_rows + dirty_rows)
    ).toArrow()
    texts = load_model().decode(result["ids"].combine_chunks())
    expected = {row[0]: row[1] for row in clean_rows} | {
        104: f"{generate_text('private', 80)} [EMAIL]"
    }
    assert dict(zip(result["doc_id"].to_pylist(), texts, strict=True)) == expected


@pytest.mark.parametrize(
    "name, survivors",
    [
        ("language_id", 8),
        ("near_dedup", 8),
        ("decontamination", 12),
        ("personal_data", 12),
        ("tokenization", 12),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(
    spark, tmp_path, name, survivors
):
    docs_df = create_documents_df(
        spark, [(*row, "north") for row in make_edge_case_rows()]
    )
    result = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, write_input_dir(tmp_path, [])
    ).toArrow()
    assert len(result) == survivors
    assert result.column_names == DOCUMENT_SCHEMA.names or name == "tokenization"


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_dir(tmp_path, [])).count() == 0


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    def fail_stage(spark, docs_df, sf_dir):
        return docs_df.filter("raise_error('stopped') IS NULL")

    input_dir = write_input_dir(tmp_path, [(1, "a clean text"), (2, QUESTION)])
    args = [input_dir, str(tmp_path / "run")]
    first_stage = ("decontamination", corpus_pipeline.drop_contaminated)
    last_stage = ("tokenization", corpus_pipeline.tokenize)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, ("tokenization", fail_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.main(args)
    assert not (tmp_path / "run" / "tokenization").exists()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("decontamination", fail_stage), last_stage]
    )
    corpus_pipeline.main(args)
    assert pq.read_table(tmp_path / "run" / "tokenization")["doc_id"].to_pylist() == [1]


def test_rejects_output_dir_with_stale_checkpoints_or_unrelated_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", [])
    corpus_pipeline.run_with_checkpoints(
        spark, write_input_dir(tmp_path, []), str(tmp_path / "run")
    )
    updated_input_dir = write_input_dir(tmp_path, [(1, "one more text")])
    for output_dir in str(tmp_path / "run"), updated_input_dir:
        with pytest.raises(FileExistsError, match="other than a run on this input"):
            corpus_pipeline.run_with_checkpoints(spark, updated_input_dir, output_dir)
