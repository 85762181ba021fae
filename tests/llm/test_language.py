"""Test language identification accuracy on held-out texts."""

import zlib

from carelake.llm import queries
from carelake.llm.language import identify_language, train_dictionaries
from tests.comparison import collect_rows, collect_tuples
from tests.llm.corpus import (
    SYLLABLES,
    assert_columns_preserved,
    doc,
    make_edge_case_documents,
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)

PREDICTION_COLUMNS = ("lang_pred", "score", "accepted")


def test_classifies_full_text_and_rejects_low_margin_predictions(spark):
    labelled_df = table(
        spark,
        [
            doc(n, generate_text(n, lang=lang), lang)
            for lang in SYLLABLES
            for n in range(40)
        ],
    )
    dictionaries = train_dictionaries(labelled_df, passages=30, passage_length=200)
    assert dictionaries == train_dictionaries(
        labelled_df.union(labelled_df).repartition(7), 30, 200
    )
    assert all(
        len(dictionary.decode()) <= 30 * 201 + 1 for dictionary in dictionaries.values()
    )

    expected_langs = {
        generate_text("new", lang=lang).upper(): lang for lang in SYLLABLES
    }
    expected_langs[
        f"{generate_text('start', 1000, 'south')} {generate_text('rest', 9000)}"
    ] = "north"
    ambiguous_texts = ["q", "Χαίρετε, αυτή η γλώσσα είναι άγνωστη"]
    rows = [
        *(
            doc(n, text, "wrong")
            for n, text in enumerate([*expected_langs, *ambiguous_texts])
        ),
        *make_edge_case_documents(),
    ]
    predictions_df = identify_language(
        with_conflicting_columns(table(spark, rows)), dictionaries
    )
    predictions = collect_rows(predictions_df)
    assert len(predictions) == len(rows)
    assert_columns_preserved(predictions_df, predictions, *PREDICTION_COLUMNS)
    for row in predictions:
        assert 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        if row["text"] in expected_langs:
            assert (row["lang_pred"], row["accepted"]) == (
                expected_langs[row["text"]],
                True,
            )
        if row["text"] in ambiguous_texts or row["lang_pred"] == "und":
            assert not row["accepted"]


def test_handles_ties_single_language_and_no_training_data(spark):
    docs_df = table(spark, [doc(1, generate_text(1), lang=None)])
    dictionary = generate_text(2, 2000).encode()
    assert collect_tuples(
        identify_language(docs_df, {"b": dictionary, "a": dictionary}),
        *PREDICTION_COLUMNS,
    ) == [("a", 0, False)]
    assert collect_tuples(
        identify_language(docs_df, {"a": dictionary}), "lang_pred", "accepted"
    ) == [("a", True)]
    assert collect_tuples(
        identify_language(docs_df, train_dictionaries(docs_df)), *PREDICTION_COLUMNS
    ) == [("und", 0, False)]
    assert identify_language(table(spark, []), {"a": dictionary}).isEmpty()


def test_query_accuracy_on_held_out_documents(spark, data_dir):
    folder = data_dir / "sf0.01"
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(folder, "documents")
    }
    held_out = [
        row
        for row in collect_rows(queries.language_id(spark, str(folder)))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(
        row["lang_pred"] == labels[row["doc_id"]] for row in held_out
    ) >= 0.97 * len(held_out)
    assert sum(row["accepted"] for row in held_out) >= 0.97 * len(held_out)
