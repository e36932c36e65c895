import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbtide.llm.language import LanguageModel, SuffixAutomaton, normalize_texts
from ebbtide.llm.queries import language_predictions
from ebbtide.session import create_small_dataframe
from tests.llm.support import (
    collect_by_id,
    make_documents,
    generate_text,
    with_clashing_columns,
)

# Syllables for two synthetic languages.
NORTH = "kra sto vik ulf en"
SOUTH = "la mi ño que en"


def make_labelled_texts(spark, rows):
    return create_small_dataframe(spark, rows, "text string, lang string")


def greedy_phrases(text, reference):
    num_phrases = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        num_phrases, start = num_phrases + 1, stop
    return num_phrases


@settings(deadline=None, database=None)
@given(
    st.text("abc", min_size=1, max_size=60), st.text("abcd", min_size=1, max_size=40)
)
def test_automaton_phrase_count_matches_greedy_parse(reference, text):
    padded = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    assert SuffixAutomaton.of(reference.encode()).count_phrases(padded) == [
        greedy_phrases(text, reference)
    ]


def test_normalization_lowercases_and_strips_digits_and_punctuation():
    assert normalize_texts(pa.array(["Él, 12 X!", "", "a"])).to_arrow().to_pylist() == [
        " él x ".encode(),
        b" ",
        b" a ",
    ]


def test_predicts_language_of_held_out_documents(spark, small_dir):
    labels = collect_by_id(spark.read.parquet(f"{small_dir}/documents.parquet"), "lang")
    predictions = collect_by_id(
        language_predictions(spark, small_dir), "held_out", "lang_pred", "score"
    )
    assert predictions.keys() == labels.keys() and all(
        0 <= score <= 1 for *_, score in predictions.values()
    )
    assert (
        np.mean(
            [
                lang == labels[doc_id]
                for doc_id, (held_out, lang, _) in predictions.items()
                if held_out
            ]
        )
        > 0.98
    )


def test_classifies_full_text_and_rejects_unrecognised_input(spark):
    rows = [(generate_text(n, 40, NORTH), "no") for n in range(200)] + [
        (generate_text(n, 40, SOUTH), "so") for n in range(10)
    ] * 2
    model = LanguageModel.fit(
        make_labelled_texts(spark, [*rows, (None, "xx"), ("123", "yy"), ("kra", None)])
    )
    mostly_south = (
        f"{generate_text(1, 3_000, NORTH)} {generate_text(2, 200_000, SOUTH)}"
    )
    docs = with_clashing_columns(
        make_documents(
            spark,
            [
                generate_text(999, 9, NORTH),
                mostly_south,
                "щит и меч",
                None,
                "",
                "1 + 2",
            ],
        )
    )
    predictions = collect_by_id(model.identify(docs), "lang_pred", "score")
    assert [predictions[doc_id][0] for doc_id in (0, 1)] == ["no", "so"]
    assert predictions[3] == predictions[4] == predictions[5] == ("und", 0)
    recognised_df = model.keep_recognised(docs.union(docs))
    assert recognised_df.columns == docs.columns and sorted(
        row.doc_id for row in recognised_df.collect()
    ) == [0, 0, 1, 1]


def test_rejects_unseen_language_in_same_script(spark):
    rows = [
        (generate_text(n, 40, syllables), lang)
        for lang, syllables in (("no", NORTH), ("so", SOUTH))
        for n in range(100)
    ]
    model = LanguageModel.fit(make_labelled_texts(spark, rows))
    # A third synthetic language that shares some syllables with NORTH.
    unseen_lang_texts = [
        generate_text(n, 200, "kra sto vi ul ne ko") for n in range(10)
    ]
    known_lang_texts = [
        generate_text(500 + num_words, num_words, syllables)
        for syllables in (NORTH, SOUTH)
        for num_words in (1, 3, 20, 400)
    ]
    docs = make_documents(
        spark,
        [
            *unseen_lang_texts,
            *known_lang_texts,
            f"{generate_text(700, 300, NORTH)} {generate_text(701, 300, SOUTH)}",
        ],
    )
    assert all(
        collect_by_id(model.identify(docs), "phrase_length")[doc_id] > 2
        for doc_id in (0, 9)
    )
    assert sorted(collect_by_id(model.keep_recognised(docs), "text")) == list(
        range(10, 19)
    )


def test_rejects_dataset_language_excluded_from_training(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    train_df = docs.filter("lang != 'de'")
    unseen_df = docs.filter("lang = 'de'")
    model = LanguageModel.fit(train_df)
    assert model.keep_recognised(unseen_df).count() < 0.05 * unseen_df.count()
    assert model.keep_recognised(train_df).count() > 0.995 * train_df.count()


def test_breaks_ties_alphabetically(spark):
    model = LanguageModel.fit(
        make_labelled_texts(spark, [("same text", "b"), ("same text", "a")])
    )
    assert collect_by_id(
        model.identify(make_documents(spark, ["text"])), "lang_pred", "score"
    ) == {0: ("a", 0.5)}


def test_handles_empty_training_and_scoring_input(spark):
    model = LanguageModel.fit(make_labelled_texts(spark, []))
    assert collect_by_id(
        model.identify(make_documents(spark, ["text"])), "lang_pred"
    ) == {0: "und"}
    assert model.identify(make_documents(spark, [])).isEmpty()
