import tracemalloc
from statistics import fmean

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_rows, read_rows, values
from tillstream.llm import jobs, language
from tillstream.llm.words import split_words

# Ten synthetic languages, enough to require a multi-byte bitmask. Each has its own consonants.
SYLLABLES = {
    f"l{n}": " ".join(
        consonant + vowel for consonant in consonants for vowel in "aeiou"
    )
    for n, consonants in enumerate("bc df gh jq vw xz βγ δζ жд klmnprst".split())
}


@pytest.fixture(scope="module")
def labelled(spark):
    labels = [lang for lang in SYLLABLES for _ in range(8)]
    rows = [
        (n, generate_text(n, 300, SYLLABLES[lang])) for n, lang in enumerate(labels)
    ]
    rows += [(100, None), (101, "123"), (102, "unlabelled")]
    return make_documents_df(spark, rows, lang=[*labels, "l0", "no letters", None])


@pytest.fixture(scope="module")
def filters(labelled):
    return language.fit_filters(labelled)


def test_split_words_extracts_letter_runs_with_combining_marks():
    words = split_words(pa.array(["Ab, 😀 aB1c", "", "́ é̂x"]))
    decoded_words = [
        "".join(map(chr, words.letters[words.limits[code] : words.limits[code + 1]]))
        for code in words.codes
    ]
    assert decoded_words == ["ab", "ab", "c", "é̂x"]
    assert (words.starts.tolist(), words.bounds.tolist()) == (
        [0, 6, 9, 2],
        [0, 3, 3, 4],
    )


def test_job_is_accurate_on_held_out_documents(spark, corpus):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(corpus, "documents")}
    predictions = collect_rows(jobs.document_languages(spark, corpus))
    held_out = [row for row in predictions if row["held_out"]]
    assert (
        len(predictions) == len(labels)
        and 0.28 < len(held_out) / len(predictions) < 0.38
    )
    assert fmean(row["lang_pred"] == labels[row["doc_id"]] for row in held_out) > 0.99
    assert all(language.MIN_SCORE <= row["score"] <= 1 for row in predictions)


def test_drops_unseen_language_in_same_script(spark, corpus):
    docs = jobs.read_table(spark, corpus)
    is_held_out = F.col("doc_id") % 3 == 0
    is_known_lang = F.col("lang") != "es"
    fitted_filters = language.fit_filters(docs.filter(is_known_lang & ~is_held_out))
    filtered_df = language.filter_known_languages(docs, fitted_filters)
    assert (
        filtered_df.filter(is_known_lang).count() == docs.filter(is_known_lang).count()
    )
    assert (
        filtered_df.filter(~is_known_lang).count()
        < 0.02 * docs.filter(~is_known_lang).count()
    )


def test_keeps_text_mixing_known_languages(spark, filters):
    mixed_text = " ".join(
        generate_text(7, 20, syllables) for syllables in SYLLABLES.values()
    )
    assert (
        language.filter_known_languages(
            make_documents_df(spark, [(1, mixed_text)]), filters
        ).count()
        == 1
    )


def test_keeps_language_with_sparse_ngrams(spark):
    # A synthetic language with 100 characters, so most long n-grams in a new text are unseen.
    alphabet = " ".join(map(chr, range(0x4E00, 0x4E64)))
    rows = [(n, generate_text(n, 300, alphabet)) for n in range(30)]
    input_df = make_documents_df(spark, rows, lang=["xx"] * 20 + [None] * 10)
    filtered_df = language.filter_known_languages(
        input_df, language.fit_filters(input_df)
    )
    assert values(filtered_df, "doc_id") == list(range(30))


def test_identifies_every_language(spark, filters):
    rows = [
        (n, generate_text(999, 6, syllables).upper())
        for n, syllables in enumerate(SYLLABLES.values())
    ]
    predictions = language.identify_languages(
        make_documents_df(spark, rows), filters
    ).collect()
    assert (
        [row.lang_pred for row in predictions] == filters.languages == list(SYLLABLES)
    )


def test_match_rates_are_corrected_for_false_positives(labelled):
    saturated_filters = language.fit_filters(labelled, cells=4096)
    unseen_text = generate_text(1, 20_000, " ".join(map(chr, range(0x4E00, 0x4F00))))
    assert saturated_filters.false_positive_rates.max() > 0.5
    assert (
        abs(
            saturated_filters.shares(
                saturated_filters.popcounts(split_words(pa.array([unseen_text])))
            )
        ).max()
        < 0.05
    )


@pytest.mark.parametrize("stretch_bytes", [0, 5, 1000])
def test_predictions_do_not_depend_on_chunk_size(filters, stretch_bytes):
    texts = pa.array([text or "" for _, text in EDGE_CASE_ROWS])
    assert filters.predict(texts, stretch_bytes) == filters.predict(texts, texts.nbytes)


def test_peak_memory_is_bounded_for_long_text(filters):
    texts = pa.array([f"{generate_text(3, 1000)} " * 2000])
    tracemalloc.start()
    predictions = filters.predict(texts)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert predictions[0]["lang_pred"].as_py() == "l9"
    assert peak_bytes < 4 * texts.nbytes


def test_edge_case_rows_are_classified_by_letters_only(spark, filters, spread_thin):
    input_df = make_documents_df(
        spark, [*EDGE_CASE_ROWS, (20, "漢字かな交じり文"), (21, "́ ️")]
    )
    predictions = language.identify_languages(input_df, filters).collect()
    assert len(predictions) == len(EDGE_CASE_ROWS) + 2
    undetermined = [
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    ]
    assert undetermined == [(doc_id, 0.0) for doc_id in (1, 2, 3, 4, 21)]

    filtered_rows = collect_rows(
        language.filter_known_languages(input_df, filters, min_score=0.9)
    )
    assert filtered_rows == [
        row for row in collect_rows(input_df) if row["doc_id"] == 2**62
    ]


@pytest.mark.parametrize("rows", [[], [(1, "words"), (2, "42")]])
def test_without_labels_predicts_undetermined_and_keeps_texts_with_letters(spark, rows):
    input_df = make_documents_df(spark, rows)
    empty_filters = language.fit_filters(input_df)
    assert language.identify_languages(input_df, empty_filters).collect() == [
        (n, "und", 0) for n, _ in rows
    ]
    filtered_df = language.filter_known_languages(input_df, empty_filters)
    assert filtered_df.select("doc_id", "text").collect() == rows[:1]
