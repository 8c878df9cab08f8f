"""Validate the jobs on the sample corpus against reference implementations and held-out labels."""

import os
from collections import Counter
from hashlib import sha256
from statistics import mean
from zlib import crc32

import pyarrow.parquet as pq
import pytest
import sentencepiece

from flightbook.llm import jobs
from flightbook.llm.sentence_pieces import DEFAULT_MODEL
from tests.llm import plain


@pytest.fixture(scope="module")
def run(spark, medium_folder):
    """Return a job runner that checks for one row per document and joins documents and labels."""

    def read_rows_by_doc_id(table_name):
        rows = pq.read_table(f"{medium_folder}/{table_name}.parquet").to_pylist()
        return {row["doc_id"]: row for row in rows}

    def run_job(job):
        results = job(spark, medium_folder).toArrow().to_pylist()
        assert sorted(row["doc_id"] for row in results) == sorted(docs)
        return [
            labels.get(row["doc_id"], {}) | docs[row["doc_id"]] | row for row in results
        ]

    docs = read_rows_by_doc_id("documents")
    labels = read_rows_by_doc_id("labels")
    return run_job


def digest(values):
    return sha256(",".join(map(str, values)).encode()).hexdigest()


def held_out(rows, num_folds, fold):
    assert all(
        r["held_out"] == (crc32(str(r["doc_id"]).encode()) % num_folds == fold)
        for r in rows
    )
    return [row for row in rows if row["held_out"]]


@pytest.mark.parametrize(
    "job, search",
    [
        (jobs.secret_spans, plain.secrets),
        (jobs.personal_data_spans, plain.personal_data),
    ],
)
def test_span_reports(run, job, search):
    for row in run(job):
        spans = search(row["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row["base_sha256"] == digest(serialized_spans)
        assert set(serialized_spans) <= set(row["spans"].split(","))
        assert any(map(str.isdigit, row["text"])) or not row["spans"]
        assert Counter(f"n_{kind}" for kind, _, _ in spans).items() <= row.items()


def test_shard_manifest(run):
    rows = run(jobs.shard_manifest)
    assert sorted((r["slot"], r["shard"]) for r in rows) == [
        divmod(n, 8) for n in range(len(rows))
    ]
    for row in rows:
        text_bytes = row["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            crc32(text_bytes),
        )


def test_quality_verdicts(run):
    rows = run(jobs.quality_verdicts)
    for row in rows:
        assert all(
            row.get(name, n) == n for name, n in plain.measures(row["text"]).items()
        )
    eval_rows = [row for row in rows if "quality" in row and not row["base_failed"]]
    assert mean(row["kept"] == row["quality"] for row in eval_rows) > 0.99


def test_toxicity_scores(run):
    held_out_rows = [
        row for row in held_out(run(jobs.toxicity_scores), 4, 2) if "toxic" in row
    ]
    assert mean(row["predicted"] for row in held_out_rows if row["toxic"]) > 0.9
    assert mean(row["predicted"] for row in held_out_rows if not row["toxic"]) < 0.05


def test_token_digests(run):
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_file=path)
    for row in run(jobs.token_digests):
        ids = reference_tokenizer.encode(row["text"])
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), digest(ids))
        assert row["decoded_sha256"] == digest([reference_tokenizer.decode(ids)])


def test_language_predictions(run):
    held_out_rows = held_out(run(jobs.language_predictions), 3, 1)
    assert (
        mean(
            row["lang_pred"] == row["lang"] and not row["rejected"]
            for row in held_out_rows
        )
        > 0.98
    )


def test_likelihood_scores(run):
    rows = run(jobs.likelihood_scores)
    counts = Counter(
        t for row in rows if not row["held_out"] for t in plain.tokens(row["text"])
    )
    held_out_rows = held_out(rows, 10, 0)
    for row in held_out_rows:
        assert row["train_tokens"] == counts.total()
        assert row["n_known"] == sum(
            token in counts for token in plain.tokens(row["text"])
        )
        assert row["base_score"] == pytest.approx(
            plain.unigram_score(row["text"], counts), 1e-9
        )
    assert mean(row["score"] > row["base_score"] for row in held_out_rows) > 0.9


def test_near_copy_groups(run):
    rows = sorted(run(jobs.near_copy_groups), key=lambda row: -row["doc_id"])
    assert all(
        row["fingerprint"] == f"{plain.fingerprint(row['text']):016x}" for row in rows
    )
    min_doc_ids = {int(row["fingerprint"], 16): row["doc_id"] for row in rows}
    groups = plain.groups(min_doc_ids, lambda a, b: (a ^ b).bit_count() <= 3)
    component_ids = {
        fingerprint: min(map(min_doc_ids.get, group))
        for group in groups
        for fingerprint in group
    }
    assert all(
        row["component_id"] == component_ids[int(row["fingerprint"], 16)]
        for row in rows
    )


def test_benchmark_overlap(run, medium_folder):
    items = [
        i.values()
        for i in pq.read_table(f"{medium_folder}/benchmark.parquet").to_pylist()
    ]
    rows = run(jobs.benchmark_overlap)
    assert any(row["contaminated"] for row in rows)
    for row in rows:
        words, hits, item_ids = plain.find_overlap(row["text"], items)
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (
            len(words),
            len(hits),
            len(item_ids),
        )
        assert row["items_sha256"] == digest(item_ids)
