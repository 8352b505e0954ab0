"""Test language identification against a reference backoff scorer and on held-out documents."""

import math
import zlib
from collections import Counter

import pytest
import regex

from riskframe.llm.jobs import language_id
from riskframe.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.helpers import explain_plan, table
from tests.llm.corpora import (
    assert_columns_preserved,
    create_invalid_utf8_df,
    create_corpus_df,
    edge_case_rows,
    random_text,
    collect_dicts,
)

LABELLED_SCHEMA = "text string, lang string"
TRAINING = [
    (random_text("first", 300, "abcdeé") + " the the The", "xa"),
    (random_text("second", 200, "cdefgß") + " the, ÜBER über", "xb"),
    (random_text("unlabelled", 50), None),
    (None, "xc"),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_corpus_df(spark, TRAINING, LABELLED_SCHEMA), longest_gram=3
    )


def tokenize(text):
    return regex.findall(r"[\p{L}\p{M}]+", text.lower())


def extract_features(word, ngram_size):
    ngrams = [
        f" {word} "[start : start + ngram_size]
        for start in range(len(word) + 3 - ngram_size)
    ]
    return [ngram for ngram in ngrams if ngram != " "] if ngram_size else [word]


def reference_prediction(text):
    log_scores = Counter(xa=0, xb=0)
    n_scored_words = 0
    for word in tokenize(text):
        for ngram_size in (0, 3, 2, 1):
            counts = {
                lang: Counter(
                    f for w in tokenize(t) for f in extract_features(w, ngram_size)
                )
                for t, lang in TRAINING[:2]
            }
            probs = {
                (lang, f): n / c.total()
                for lang, c in counts.items()
                for f, n in c.items()
            }
            if known_features := [
                f
                for f in extract_features(word, ngram_size)
                if ("xa", f) in probs or ("xb", f) in probs
            ]:
                for lang in log_scores:
                    log_probs = [
                        math.log(probs.get((lang, f), min(probs.values()) / 2))
                        for f in known_features
                    ]
                    log_scores[lang] += sum(log_probs) / len(log_probs)
                n_scored_words += 1
                break
    best_lang = max(log_scores, key=log_scores.get)
    return best_lang, n_scored_words / len(tokenize(text)) / sum(
        math.exp(log_score - log_scores[best_lang]) for log_score in log_scores.values()
    )


def test_scores_back_off_from_words_to_shorter_ngrams(spark, model):
    texts = [
        "The",
        "Über!",
        "abababababab",
        "zzßzz",
        "zazdz qqq",
        "cdcdcdcdcdcd, the—edededededed",
        "xyz",
    ]

    predictions = collect_dicts(
        identify_language(create_corpus_df(spark, enumerate(texts)), model)
    )

    for row in predictions:
        language, score = reference_prediction(row["text"])
        assert (row["lang_pred"], row["score"]) == (
            language,
            pytest.approx(score),
        ), row["text"]


def test_handles_edge_case_rows(spark, model):
    docs_df = create_corpus_df(spark, edge_case_rows()).selectExpr(
        "*", "'old' as SCORE"
    )

    predictions = collect_dicts(identify_language(docs_df, model))

    assert_columns_preserved(predictions)
    assert Counter((row["doc_id"], row["text"]) for row in predictions) == Counter(
        edge_case_rows()
    )
    for row in predictions:
        assert "SCORE" not in row and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not tokenize(row["text"] or ""))
    assert (
        identify_language(create_invalid_utf8_df(spark), model, keep_text=False)
        .first()
        .lang_pred
        == "xa"
    )


def test_filter_keeps_only_high_confidence_documents(spark, model):
    docs_df = create_corpus_df(
        spark, enumerate([random_text("new", 40, "abé"), "漢字", "123", None])
    ).selectExpr("*", "7 as score")

    filtered_df = filter_by_language_score(docs_df, model)

    assert filtered_df.columns == docs_df.columns
    assert [(row.doc_id, row.score) for row in filtered_df.collect()] == [(0, 7)]


def test_empty_training_set_predicts_undetermined(spark, model):
    untrained_model = fit_language_model(create_corpus_df(spark, [], LABELLED_SCHEMA))

    assert identify_language(
        create_corpus_df(spark, [(1, "abc")]), untrained_model
    ).first()[-2:] == ("und", 0)
    assert identify_language(create_corpus_df(spark, []), model).count() == 0


def test_model_respects_max_features(spark):
    small_model = fit_language_model(
        create_corpus_df(spark, TRAINING, LABELLED_SCHEMA),
        longest_gram=2,
        max_features=60,
    )

    assert (
        0
        < sum(
            len(indices) for level in small_model.levels for indices, _ in level.gains
        )
        <= 60
    )
    assert (
        identify_language(
            create_corpus_df(spark, [(1, random_text("new", 30, "fgß"))]), small_model
        )
        .first()
        .lang_pred
        == "xb"
    )


def test_job_identifies_language_of_held_out_documents(spark, small):
    result_df = language_id(spark, small)
    predictions = result_df.toPandas().merge(table(small, "documents"))

    assert result_df.columns == ["doc_id", "held_out", "lang_pred", "score"]
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (predictions.lang_pred == predictions.lang)[
        predictions.held_out
    ].mean() > 0.98
    assert "Exchange" not in explain_plan(result_df)
