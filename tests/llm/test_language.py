"""Tests for language identification, evaluated on held-out texts."""

import pytest

from chartlake.llm import queries
from chartlake.llm.language import identify_language, learn_dictionaries
from tests.llm.corpus import SYLLABLES, TextGenerator, collect_by_id, documents, make_df


def make_labelled_df(spark, rows):
    return make_df(spark, rows, lang="string", text="string")


@pytest.fixture(scope="module")
def lessons() -> list[tuple]:
    gen = TextGenerator(1)
    rows = [(lang, gen.text(3, lang)) for lang in SYLLABLES for _ in range(20)]
    return [
        *rows,
        *rows[-5:],
        (None, gen.text(3)),
        ("digits", "12 34"),
        ("nothing", None),
    ]


@pytest.fixture(scope="module")
def dictionaries(spark, lessons):
    return learn_dictionaries(make_labelled_df(spark, lessons), dictionary_bytes=8192)


def test_dictionaries_are_bounded_and_deterministic(spark, lessons, dictionaries):
    assert {
        lang: len(content) for lang, content in dictionaries.items()
    } == dict.fromkeys(SYLLABLES, 8192)
    assert list(dictionaries) == ["south", "east", "north"]
    shuffled_df = make_labelled_df(spark, lessons[::-1] * 2).repartition(3)
    assert learn_dictionaries(shuffled_df, dictionary_bytes=8192) == dictionaries
    with pytest.raises(ValueError, match="more than 2 languages"):
        learn_dictionaries(shuffled_df, max_languages=2)


def test_ignores_case_and_symbols_and_uses_full_text(spark, dictionaries):
    gen = TextGenerator(2)
    texts = [
        gen.line(12, "east").upper(),
        " ### ".join(gen.words(12, "south")),
        f"{gen.line(3000, 'north')} {gen.line(30_000, 'south')}",
    ]
    result = identify_language(documents(spark, texts), dictionaries)
    assert collect_by_id(result, "language") == ["east", "south", "south"]


def test_text_without_letters_is_undetermined(spark, dictionaries):
    result = identify_language(documents(spark, [None, "", "12 ?! 😀"]), dictionaries)
    assert (
        collect_by_id(result, "best_lang", "language", "score")
        == [("und", "und", 0.0)] * 3
    )


def test_tie_selects_first_language_but_is_undetermined(spark, dictionaries):
    identical_dictionaries = {"a": dictionaries["north"], "b": dictionaries["north"]}
    result = identify_language(
        documents(spark, [TextGenerator(3).text(2)]), identical_dictionaries
    )
    assert collect_by_id(result, "best_lang", "margin", "score", "language") == [
        ("a", 0.0, 0.5, "und")
    ]


def test_handles_one_or_zero_dictionaries(spark, dictionaries):
    docs = documents(spark, ["word"])
    assert collect_by_id(
        identify_language(docs, {"a": dictionaries["east"]}), "language"
    ) == ["a"]
    assert collect_by_id(identify_language(docs, {}), "language") == ["und"]


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        queries.document_languages(spark, sample_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    held_out = predictions[predictions.held_out]
    assert 0.15 < len(held_out) / len(predictions) < 0.25
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert predictions.score.between(0, 1).all()
