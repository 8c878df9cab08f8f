"""Small test corpora. All words, keys, addresses and insults are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
SYLLABLES = {
    "north": "sk vor heim und gr ald bj or sten vik rag nar".split(),
    "south": "ma lu cí na te ro pa so mi lla qué do".split(),
    "east": "ki shu zen to ka yo ryu chi wa ne fu gō".split(),
}
# Names that collide with operator output and temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "spans score shard slot hops kept ids decoded rejected n_words n_hit item_ids fingerprint "
    "key copy id row rank found document revealed label count sizes length odd.name"
).split()


def generate_text(seed, num_words, language="north"):
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return (id, text) rows with nulls, blanks, duplicates, unusual characters and long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "one"),
        (9005, "Two WORDS"),
        (9006, "\ufeffÉÀ 😀 İstanbul\u00a0x\u2028y \x00 ▁ 漢字 \x1f\x85 end\n"),
        (9007, generate_text("twice", 60)),
        (9007, generate_text("twice", 60)),
        (9007, generate_text("same id", 60)),
        (None, generate_text("no id", 60)),
        (None, None),
        (9008, "\n".join(generate_text(f"line {line}", 100) for line in range(250))),
    ]


def table(rows):
    """Convert (id, text) or (id, text, language) rows to an Arrow table of documents."""
    records = [dict(zip(DOCUMENT_SCHEMA.names, row, strict=False)) for row in rows]
    documents = [
        r | {"n_chars": None if r["text"] is None else len(r["text"])} for r in records
    ]
    return pa.Table.from_pylist(documents, DOCUMENT_SCHEMA)


def create_documents_df(spark, rows):
    """Create a two-partition DataFrame of documents that includes all `CONFLICTING_COLUMNS`."""
    arrow_table = table(rows)
    for name in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            name, pa.array(["mine"] * len(rows), pa.string())
        )
    return spark.createDataFrame(arrow_table).coalesce(2)


def collect_and_verify(df, input_rows, *added_cols):
    """Collect an operator's output, asserting that it added its columns and preserved its input."""
    output_rows = df.toArrow().to_pylist()
    passthrough_cols = [name for name in CONFLICTING_COLUMNS if name not in added_cols]
    assert sorted(df.columns) == sorted(
        [*DOCUMENT_SCHEMA.names, *passthrough_cols, *added_cols]
    )
    assert all(row[name] == "mine" for row in output_rows for name in passthrough_cols)
    assert sorted(repr((row["doc_id"], row["text"])) for row in output_rows) == sorted(
        repr(row[:2]) for row in input_rows
    )
    return output_rows
