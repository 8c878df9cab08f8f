import pytest

from flightbook.llm.language import (
    LanguageDictionaries,
    identify_languages,
    train_language_dictionaries,
)
from flightbook.llm.sampling import sample_texts
from tests.llm.corpora import (
    SYLLABLES,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_and_verify,
)

ADDED_COLUMNS = ("lang_pred", "score", "margin", "rejected")


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (n, generate_text(n, 300, lang), lang) for lang in SYLLABLES for n in range(30)
    ]
    return train_language_dictionaries(
        create_documents_df(
            spark, [*rows, *make_edge_case_rows(), (1, "123", "digits")]
        )
    )


def test_classifies_held_out_documents_case_insensitively_using_full_text(
    spark, dictionaries
):
    rows = [
        (n, generate_text(-n, 10 * n, lang), lang)
        for lang in SYLLABLES
        for n in range(1, 20)
    ]
    rows.append((0, generate_text(-1, 50, "south").upper(), "south"))
    rows.append(
        (
            0,
            generate_text(-1, 3000, "north") + generate_text(-1, 20_000, "east"),
            "east",
        )
    )
    for row in collect_and_verify(
        identify_languages(create_documents_df(spark, rows), dictionaries),
        rows,
        *ADDED_COLUMNS,
    ):
        assert (row["lang_pred"], row["rejected"]) == (row["lang"], False)
        assert 0.5 < row["score"] <= 1


def test_rejects_non_alphabetic_and_ambiguous_texts(spark, dictionaries):
    rows = [
        (1, "12 + 34 = 46 😀"),
        (2, "Съешь же ещё этих мягких булок"),
        *make_edge_case_rows(),
    ]
    for row in collect_and_verify(
        identify_languages(create_documents_df(spark, rows), dictionaries),
        rows,
        *ADDED_COLUMNS,
    ):
        if not any(map(str.isalpha, row["text"] or "")):
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)
        else:
            assert row["lang_pred"] in SYLLABLES
            assert row["rejected"] or row["doc_id"] != 2


def test_boilerplate_in_one_language_does_not_bias_predictions(spark):
    boilerplate = generate_text("notice", 80, "east")[::-1]
    rows = [
        (
            n,
            f"{boilerplate if lang == 'south' and n % 3 == 0 else ''} {generate_text(n, 80, lang)}",
            lang,
        )
        for lang in ("north", "south")
        for n in range(600)
    ]
    trained_dictionaries = train_language_dictionaries(
        create_documents_df(spark, rows), dictionary_bytes=2**14
    )
    assert boilerplate.encode() not in trained_dictionaries.contents["south"]
    row = identify_languages(
        create_documents_df(spark, [(1, f"{boilerplate} {generate_text(-1, 50)}")]),
        trained_dictionaries,
    ).first()
    assert (row.lang_pred, row.rejected) == ("north", False)


def test_tie_resolves_to_more_frequent_language_and_is_rejected(spark):
    identical_dictionaries = LanguageDictionaries(
        dict.fromkeys(["common", "rare"], generate_text(1, 500).encode())
    )
    row = identify_languages(
        create_documents_df(spark, [(1, generate_text(2, 50))]), identical_dictionaries
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == ("common", 0.5, True)


def test_sample_texts_enforces_limits_and_deduplicates(spark):
    labelled_df = spark.range(6000).selectExpr(
        "id % 3 = 0 AS label", "string(id % 3000) AS text"
    )
    samples = sample_texts(labelled_df, max_bytes=1000, max_labels=2)
    assert list(samples) == ["false", "true"]
    for texts in samples.values():
        assert 900 < len(" ".join(texts)) < 1000 and len(set(texts)) == len(texts)
    with pytest.raises(ValueError, match="more than 1 different labels"):
        sample_texts(labelled_df, max_bytes=1000, max_labels=1)


def test_empty_training_set_predicts_undetermined_language(spark):
    empty_dictionaries = train_language_dictionaries(create_documents_df(spark, []))
    assert (
        collect_and_verify(
            identify_languages(create_documents_df(spark, []), empty_dictionaries),
            [],
            *ADDED_COLUMNS,
        )
        == []
    )
    assert (
        identify_languages(
            create_documents_df(spark, [(1, "word")]), empty_dictionaries
        )
        .first()
        .lang_pred
        == "und"
    )
