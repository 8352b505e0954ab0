"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word is a lowercased run of Unicode letters and marks. A word in any language's vocabulary is scored by its log
frequency in each language. An out-of-vocabulary word is padded with a space on each side and scored by the mean over
its known n-grams, using the highest n-gram order that has a match. A text's score is the sum of its word scores.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.llm.arrays import (
    TokenizedBatch,
    pack_binary_array,
    byte_class,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    split_words,
    unpack_binary_array,
    replace_invalid_utf8,
)
from riskframe.llm.frames import (
    AliasedFrame,
    annotate,
    broadcast,
    map_text_batches,
    materialise,
)
from riskframe.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
WHOLE_WORD = 0
# These limits and max_features bound the model size. Words over MAX_WORD_BYTES are always scored by their n-grams.
MAX_LANGUAGES, MAX_WORD_BYTES = 1000, 64
LETTER_BYTES = byte_class(rb"[a-z\x80-\xff]")
FEATURE_COUNT_SCHEMA = "lang string, width int, feature string, n bigint"
# Each word expands to roughly 50 n-grams, so word batches are smaller than text batches.
WORD_BATCH_BYTES = 1 << 20


def _tokenize_words(texts: pa.Array) -> TokenizedBatch:
    letters_or_ascii = pc.replace_substring_regex(
        texts, r"[^\p{L}\p{M}\x00-\x7F]+", " "
    )
    return split_words(pc.utf8_lower(letters_or_ascii), LETTER_BYTES)


def _extract_features(words: pa.Array, width: int) -> tuple[pa.Array, np.ndarray]:
    """Return the features (whole words or ``width``-character n-grams) and the source word index of each."""
    if width == WHOLE_WORD:
        return words, np.arange(len(words))
    data, offsets = unpack_binary_array(
        pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b" ", b"")
    )
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    word_starts = np.searchsorted(char_offsets, offsets)
    counts = np.maximum(np.diff(word_starts) - width + 1, 0)
    ngram_starts = concat_ranges(word_starts[:-1], counts)
    lengths = char_offsets[ngram_starts + width] - char_offsets[ngram_starts]
    return pack_binary_array(
        data[concat_ranges(char_offsets[ngram_starts], lengths)],
        lengths_to_offsets(lengths),
    ), offsets_to_row_indices(lengths_to_offsets(counts))


def _count_words(batch: pa.RecordBatch) -> list:
    words = _tokenize_words(replace_invalid_utf8(batch["text"]))
    languages = batch["lang"].dictionary_encode()
    lang_ids = languages.indices.to_numpy().astype(np.int64)[
        offsets_to_row_indices(words.offsets)
    ]
    pairs, counts = np.unique(lang_ids << 32 | words.codes, return_counts=True)
    widths = np.full(len(pairs), WHOLE_WORD)
    return [
        languages.dictionary.take(pairs >> 32),
        widths,
        words.vocabulary.take(pairs & 0xFFFFFFFF),
        counts,
    ]


def _count_ngrams(longest: int, batch: pa.RecordBatch) -> list:
    count_tables = []
    for width in range(1, longest + 1):
        ngrams, word_ids = _extract_features(batch["text"], width)
        rows = pa.table(
            {
                "lang": batch["lang"].take(word_ids),
                "feature": ngrams,
                "n": batch["n"].take(word_ids),
            }
        )
        counts = rows.group_by(["lang", "feature"], use_threads=False).aggregate(
            [("n", "sum")]
        )
        count_tables.append(
            counts.append_column("width", pa.array(np.full(len(counts), width)))
        )
    return (
        pa.concat_tables(count_tables)
        .select(["lang", "width", "feature", "n_sum"])
        .columns
    )


def _select_top_features(counts: DataFrame, top_k: int) -> DataFrame:
    """Return at most ``top_k`` features per language and width, with their relative frequency as ``share``.

    The minimum count is derived from a histogram of the counts, so no task has to sort a language's vocabulary.
    """
    window = Window.partitionBy("lang", "width")
    histogram = counts.groupBy("lang", "width", "n").agg(F.count("*").alias("features"))
    ranked = histogram.select(
        "*",
        F.sum("features").over(window.orderBy(F.desc("n"))).alias("as_frequent"),
        F.sum(F.col("n") * F.col("features")).over(window).alias("total"),
    )
    top_counts = ranked.filter(F.col("as_frequent") <= top_k)
    thresholds = top_counts.groupBy("lang", "width", "total").agg(
        F.min("n").alias("least")
    )
    top_features = counts.join(F.broadcast(thresholds), ["lang", "width"]).filter(
        "n >= least"
    )
    return top_features.selectExpr(
        "lang", "width", "binary(feature) as feature", "n / total as share"
    )


@dataclass(frozen=True)
class BackoffLevel:
    """One backoff level, holding each language's feature indices and log frequencies.

    Log frequencies are relative to the unseen-feature penalty, which is half the lowest retained frequency.
    """

    width: int
    features: pa.Array
    gains: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls, width: int, frequencies: pa.Table, languages: list[str]
    ) -> BackoffLevel:
        frequencies = frequencies.filter(pc.field("width") == width)
        encoded = (
            frequencies["feature"]
            .combine_chunks()
            .cast(pa.large_binary())
            .dictionary_encode()
        )
        relative_freq = frequencies["share"].to_numpy()
        gain = np.log(2 * relative_freq / relative_freq.min(initial=1))
        lang_ids = pc.index_in(
            frequencies["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        lang_rows = (
            np.flatnonzero(lang_ids == lang_id) for lang_id in range(len(languages))
        )
        return cls(
            width,
            encoded.dictionary,
            [(encoded.indices.to_numpy()[rows], gain[rows]) for rows in lang_rows],
        )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    levels: list[BackoffLevel]

    def predict(self, texts: pa.Array) -> list:
        """Return the predicted language and confidence score for each text."""
        if not self.languages:
            return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
        texts = replace_invalid_utf8(texts)
        log_likelihoods, coverage = self._log_likelihoods(_tokenize_words(texts))
        posterior = 1 / np.exp(log_likelihoods - log_likelihoods.max(axis=0)).sum(
            axis=0
        )
        has_letter = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)
        predicted = pa.array(self.languages).take(log_likelihoods.argmax(axis=0))
        return [
            pc.if_else(has_letter, predicted, UNDETERMINED),
            pc.if_else(has_letter, posterior * coverage, 0.0),
        ]

    def _log_likelihoods(self, words: TokenizedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return a (languages, texts) log-likelihood matrix and each text's fraction of words matched at any level."""
        matches = []
        is_known = np.zeros(len(words.vocabulary), bool)
        for level in self.levels:
            unmatched_ids = np.flatnonzero(~is_known)
            features, source_indices = _extract_features(
                words.vocabulary.take(unmatched_ids), level.width
            )
            feature_ids = pc.fill_null(
                pc.index_in(features, level.features), -1
            ).to_numpy()
            word_ids = unmatched_ids[source_indices[feature_ids >= 0]]
            matches.append(
                (
                    word_ids,
                    feature_ids[feature_ids >= 0],
                    1 / np.bincount(word_ids)[word_ids],
                )
            )
            is_known[word_ids] = True

        text_indices = offsets_to_row_indices(words.offsets)
        lengths = np.diff(words.offsets)
        log_likelihoods = np.zeros((len(self.languages), len(lengths)))
        for lang_id in range(len(self.languages)):
            word_scores = np.zeros(len(is_known))
            for level, (word_ids, feature_ids, weights) in zip(self.levels, matches):
                gain = np.bincount(*level.gains[lang_id], len(level.features))
                word_scores += np.bincount(
                    word_ids, gain[feature_ids] * weights, len(is_known)
                )
            log_likelihoods[lang_id] = np.bincount(
                text_indices, word_scores[words.codes], len(lengths)
            )
        return log_likelihoods, np.bincount(
            text_indices, is_known[words.codes], len(lengths)
        ) / np.maximum(lengths, 1)


def fit_language_model(
    labelled: DataFrame, longest_gram: int = 5, max_features: int = 2_000_000
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of rows with non-null ``text`` and ``lang``.

    ``max_features`` is split evenly across languages and backoff levels, each keeping its most frequent features.
    Returns an empty model if no rows qualify. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` distinct labels.
    """

    def aggregate_counts(counts: DataFrame) -> DataFrame:
        return materialise(
            counts.groupBy("lang", "width", "feature").agg(F.sum("n").alias("n"))
        )

    words = aggregate_counts(
        map_text_batches(
            labelled.select("lang", "text").dropna(), _count_words, FEATURE_COUNT_SCHEMA
        )
    )
    languages = sorted(
        row.lang
        for row in words.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values")
    word_texts = words.withColumnRenamed("feature", "text")
    ngrams = aggregate_counts(
        map_text_batches(
            word_texts,
            partial(_count_ngrams, longest_gram),
            FEATURE_COUNT_SCHEMA,
            WORD_BATCH_BYTES,
        )
    )
    counts = words.union(ngrams).filter(
        f"feature != ' ' and octet_length(feature) <= {MAX_WORD_BYTES}"
    )
    widths = [WHOLE_WORD, *range(longest_gram, 0, -1)]
    frequencies = _select_top_features(
        counts, max_features // (len(widths) * max(len(languages), 1))
    ).toArrow()
    return LanguageModel(
        languages, [BackoffLevel.of(width, frequencies, languages) for width in widths]
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, keep_text: bool = True
) -> DataFrame:
    """Add ``lang_pred`` and ``score``, computed independently from each row's full ``text`` without a shuffle.

    The score is the top language's posterior probability multiplied by the fraction of words with a known feature.
    Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is null or has no
    letters, or if the model is empty. Duplicate rows get identical results.
    """
    aliased = AliasedFrame(docs)
    broadcast_model = broadcast(docs.sparkSession, model)
    return annotate(
        aliased,
        aliased.rows,
        lambda texts: broadcast_model().predict(texts),
        "lang_pred string, score double",
        (),
        keep_text,
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the input rows, unchanged, whose language is identified with a score of at least ``min_score``."""
    aliased = AliasedFrame(docs)
    scored = identify_language(
        aliased.rows.withColumnRenamed(aliased["text"], "text"), model
    )
    filtered = scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    )
    return aliased.restore(filtered.withColumnRenamed("text", aliased["text"]), [])
