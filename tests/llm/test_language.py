"""Tests for language identification: held-out accuracy and the effect of each signal."""

import pytest
from pyspark.sql.functions import pmod, xxhash64

from ledgermill.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    identify_page_languages,
    filter_by_language,
)
from ledgermill.llm.queries import page_languages
from ledgermill.llm.tables import DOCUMENTS
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    collect_sorted,
    read_generated_rows,
    with_conflicting_columns,
)
from tests.support import create_df, to_sorted_tuples

# Both texts are similar in length and contain "hotel", so that word favors neither language.
ENGLISH = "the hotel was with them yesterday a"
GERMAN = "das hotel ist nicht zu gross gewesen"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [(ENGLISH, "en"), (GERMAN, "de"), (None, "en"), ("ignored", None)]
    return fit_language_model(create_df(spark, "text string, lang string", rows))


def test_held_out_accuracy(spark, data_dir):
    docs_df = DOCUMENTS.read(spark, str(data_dir / "sf0.01"))
    is_held_out = pmod(xxhash64("text"), 2) == 0
    fitted_model = fit_language_model(
        docs_df.filter(~is_held_out), docs_per_language=30
    )
    predictions = to_sorted_tuples(
        identify_languages(docs_df.filter(is_held_out), fitted_model),
        "lang",
        "language",
    )
    assert sum(label == predicted for label, predicted in predictions) >= 0.98 * len(
        predictions
    )


def test_page_metadata_decides_language_only_for_ambiguous_text(spark, model):
    cases = [
        ("http://a.com/", '<html LANG="de-AT">hotel', "de"),
        ("http://b.com/", "<html lang=en>hotel", "en"),
        (
            "http://c.com/",
            "<meta content='de' http-equiv='Content-Language'>hotel",
            "de",
        ),
        ("http://d.de:8080/", "hotel", "de"),
        ("http://e.co.uk/", "hotel", "en"),
        (
            "http://f.de/",
            f'<html lang="de"><script>{GERMAN * 9}</script>{ENGLISH}',
            "en",
        ),
        *((f"http://www.g.com/{n}", GERMAN, "de") for n in range(12)),
        ("http://www.g.com/", "hotel", "de"),
        ("http://new.g.com/", "hotel", "de"),
        *((f"http://en.g.com/{n}", ENGLISH, "en") for n in range(6)),
        ("http://en.g.com/", "hotel", "en"),
        *((f"http://h{n}.com/", ENGLISH, "en") for n in range(12)),
        (None, "hotel", "en"),
        ("http://www.g.com/none", None, "und"),
    ]
    rows = [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    pages_df = create_df(spark, "page_id int, url string, html string", rows)
    predictions = collect_sorted(identify_page_languages(pages_df, model), "page_id")
    assert [row["language"] for row in predictions] == [
        expected for *_, expected in cases
    ]
    assert all(0.5 <= row["confidence"] <= 1 for row in predictions)


def test_drops_rows_outside_target_languages(spark, model):
    texts = [None, "", "12 345 !", "совсем другой язык", GERMAN, f"{ENGLISH} " * 20_000]
    rows = [*enumerate(texts), (None, ENGLISH), (4, GERMAN)]
    docs_df = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows), "language", "host"
    )
    filtered_df = filter_by_language(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_sorted_tuples(filtered_df, "doc_id", "language") == [
        (n, "mine") for n in (None, 4, 4, 5)
    ]
    assert_conflicting_columns_preserved(filtered_df)
    assert to_sorted_tuples(filter_by_language(docs_df, model, ["de"]), "doc_id") == [
        (4,),
        (4,),
    ]


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(create_df(spark, "text string, lang string", []))
    assert (
        identify_languages(documents(spark, [ENGLISH]), empty_model).first().language
        == "und"
    )
    assert filter_by_language(documents(spark, [ENGLISH]), empty_model).count() == 1


def test_accuracy_on_generated_pages(spark, data_dir):
    predictions = collect_sorted(
        page_languages(spark, str(data_dir / "sf0.01")), "page_id"
    )
    pages = read_generated_rows(data_dir, "pages", "sf0.01")
    is_correct = [
        f"/{row['language']}/" in page["url"]
        for row, page in zip(predictions, pages, strict=True)
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)
