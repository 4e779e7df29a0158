"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are bit-sliced: each cell holds one bit per language. The AND of an n-gram's cells is therefore a
bitmask of all languages that contain it. The predicted language is the one with the most hits,
after correcting for its filter's false positive rate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    SEGMENT_BYTES,
    lengths_to_offsets,
    chunk_slices,
    split_at_whitespace,
    text_chunks,
    text_or_empty,
)
from tillstream.llm.words import ROLLING_HASH_BASE, Words, mix_hashes, split_words
from tillstream.sources.workspace import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.1

# A text matches a language if it reaches this fraction of its baseline long n-gram hit rate.
# 99% of held-out texts exceed 0.9; texts in unseen languages typically reach 0.2 to 0.4.
_MIN_BASELINE_RATIO = 0.5

# Minimum fraction of a mixed-language text's long n-grams that must match any known language.
_MIN_MIXED_COVERAGE = 0.8

DOCUMENTS_PER_LANGUAGE = 10_000
MAX_LANGUAGES = 1024
FILTER_CELLS = 2**20

_NGRAM_ORDERS = range(2, 5)
_NUM_HASHES = 3
_STRIPE_CELLS = 2**13

# Languages with the same alphabet share most bigrams, so bigrams cannot detect unknown languages.
_LONG_NGRAM_ORDERS = range(3, 5)

# During scoring, n-grams use about 30 times as much memory as the input text.
_SCORING_CHUNK_BYTES = 2**19

# Minimum relative frequency of an n-gram in its language; caps each filter at 500,000 n-grams.
_MIN_SHARE = 2e-6

# Drop n-grams this many times more common in another language: quotes, boilerplate, wrong labels.
_FOREIGN_RATIO = 8


def _split_segments(
    texts: pa.Array, segment_bytes: int = SEGMENT_BYTES
) -> pa.ListArray:
    """Split texts into segments of about `segment_bytes`. No n-gram spans words, so none is lost."""
    segments = [
        list(split_at_whitespace(text, segment_bytes))
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(segments, pa.list_(pa.string()))


def _hash_ngrams(
    words: Words, orders: range = _NGRAM_ORDERS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the distinct words' n-gram hashes and the n-gram count per word.

    Words are padded on both sides so that prefixes and suffixes produce distinct n-grams.
    """
    padded = np.insert(words.letters, words.limits, 0).astype(np.uint64)
    hashes = padded
    within_word = np.ones(len(padded), bool)
    for order in _NGRAM_ORDERS:
        hashes = hashes[:-1] * ROLLING_HASH_BASE + padded[order - 1 :]
        within_word = within_word[:-1] & ((padded[order - 2 : -1] != 0) | (order == 2))
        if order in orders:
            counts = np.maximum(np.diff(words.limits) + 3 - order, 0)
            yield hashes[within_word] * ROLLING_HASH_BASE + np.uint64(order), counts


def _bloom_indices(ngrams: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """Yield the n-grams' cell indices for each hash function. `cells` must be a power of two."""
    hashes = mix_hashes(ngrams)
    for _ in range(_NUM_HASHES):
        hashes = hashes * ROLLING_HASH_BASE
        yield (hashes >> np.uint64(65 - cells.bit_length())).view(np.int64)


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _chance_adjusted_hit_rate(
    hits: np.ndarray, totals: np.ndarray, fp_rate: np.ndarray | float
) -> np.ndarray:
    return (hits / np.maximum(totals, 1) - fp_rate) / np.maximum(1 - fp_rate, 1e-9)


class LanguageFilters(NamedTuple):
    """Bit-sliced Bloom filters: `masks` has one row per cell, with bit `n` for `languages[n]`.

    `usual_shares` holds each filter's expected long n-gram hit rate on unseen text in its language.
    """

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    usual_shares: np.ndarray

    def popcounts(self, words: Words, orders: range = _NGRAM_ORDERS) -> np.ndarray:
        """Return n-gram counts per text: hits per filter, then hits in any filter, then the total."""
        hits = np.zeros((len(self.languages) + 2, len(words.limits) - 1), np.int32)
        for ngrams, counts in _hash_ngrams(words, orders):
            cell_masks = [
                self.masks.take(indices, axis=0)
                for indices in _bloom_indices(ngrams, len(self.masks))
            ]
            matches = np.bitwise_and.reduce(cell_masks)
            offsets = lengths_to_offsets(counts)
            for n in range(len(self.languages)):
                hits[n] += _segment_sums(matches[:, n // 8] >> n % 8 & 1, offsets)
            hits[-2] += _segment_sums(matches.any(axis=1), offsets)
            hits[-1] += counts
        return np.column_stack(
            [_segment_sums(row[words.codes], words.bounds) for row in hits]
        )

    def shares(self, popcounts: np.ndarray) -> np.ndarray:
        """Estimate the n-gram hit rate per text and language, corrected for false positives."""
        return _chance_adjusted_hit_rate(
            popcounts[:, :-2], popcounts[:, -1:], self.false_positive_rates
        )

    def joint_shares(self, popcounts: np.ndarray) -> np.ndarray:
        """Estimate each text's hit rate in all languages combined, corrected for false positives."""
        fp_rate = 1 - np.prod(1 - self.false_positive_rates)
        return _chance_adjusted_hit_rate(popcounts[:, -2], popcounts[:, -1], fp_rate)

    def _count(self, texts: pa.Array, segment_bytes: int, orders: range) -> np.ndarray:
        segments = _split_segments(texts, segment_bytes)
        chunks = (
            segments.values[chunk]
            for chunk in chunk_slices(segments.values, _SCORING_CHUNK_BYTES)
        )
        segment_counts = np.vstack(
            [self.popcounts(split_words(chunk), orders) for chunk in chunks]
        )
        return np.add.reduceat(segment_counts, segments.offsets.to_numpy()[:-1])

    def knows(self, texts: pa.Array, min_score: float = MIN_SCORE) -> np.ndarray:
        """Return whether each text's long n-grams match a known language or a mix of them."""
        popcounts = self._count(texts, SEGMENT_BYTES, _LONG_NGRAM_ORDERS)
        # Allow two standard errors, so a short text is not rejected over a single name or key.
        margin = np.maximum(popcounts[:, -1:], 1) ** -0.5
        thresholds = np.maximum(
            (_MIN_BASELINE_RATIO - margin) * self.usual_shares, min_score
        )
        matches_language = (self.shares(popcounts) >= thresholds).any(axis=1)
        is_mixed = self.joint_shares(popcounts) >= max(_MIN_MIXED_COVERAGE, min_score)
        return (popcounts[:, -1] > 0) & (
            matches_language | is_mixed | (not self.languages)
        )

    def predict(
        self, texts: pa.Array, segment_bytes: int = SEGMENT_BYTES
    ) -> pa.StructArray:
        """Predict the language of each full text. `segment_bytes` only limits memory usage."""
        popcounts = self._count(texts, segment_bytes, _NGRAM_ORDERS)
        has_letters = popcounts[:, -1] > 0
        best_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            hit_rates = self.shares(popcounts[has_letters])
            best_indices[has_letters], scores[has_letters] = hit_rates.argmax(
                axis=1
            ), hit_rates.max(axis=1)
        predictions = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays(
            [predictions, scores.clip(0, 1)], ["lang_pred", "score"]
        )


def _iter_labelled_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, Words]]:
    for chunk in text_chunks(batches):
        for language in chunk["language"].unique():
            texts = _split_segments(
                chunk["text"].filter(pc.equal(chunk["language"], language))
            ).values
            for text_slice in chunk_slices(texts):
                yield language, split_words(texts[text_slice])


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, words in _iter_labelled_words(batches):
        word_counts = np.bincount(words.codes, minlength=len(words.limits) - 1)
        for order, (ngrams, counts) in zip(_NGRAM_ORDERS, _hash_ngrams(words)):
            encoded = pa.array(ngrams.view(np.int64)).dictionary_encode()
            totals = np.bincount(
                encoded.indices, np.repeat(word_counts, counts)
            ).astype(np.int64)
            label, is_long = (
                pa.repeat(x, len(totals))
                for x in (language, order in _LONG_NGRAM_ORDERS)
            )
            yield pa.record_batch(
                {
                    "language": label,
                    "ngram": encoded.dictionary,
                    "is_long": is_long,
                    "uses": totals,
                }
            )


def _select_typical_ngrams(examples: DataFrame) -> DataFrame:
    """Select each language's typical n-grams and their contributions to its baseline hit rate.

    An n-gram seen only once contributes nothing, as it would be unseen if its text were held out.
    """
    counts = materialize(
        examples.mapInArrow(
            _count_ngrams, "language int, ngram long, is_long boolean, uses long"
        )
        .groupBy("language", "ngram", "is_long")
        .agg(F.sum("uses").alias("uses"))
    )
    long_count = F.when(F.col("is_long"), F.col("uses")).otherwise(0)
    totals = counts.groupBy("language").agg(
        F.sum("uses").alias("total"), F.sum(long_count).alias("long_total")
    )
    baseline_contribution = F.when(
        long_count > 1, long_count / F.col("long_total")
    ).otherwise(0.0)
    frequency = F.col("uses") / F.col("total")
    return (
        counts.join(F.broadcast(totals), "language")
        .filter(frequency >= _MIN_SHARE)
        .withColumn("highest", F.max(frequency).over(Window.partitionBy("ngram")))
        .filter(frequency * _FOREIGN_RATIO >= F.col("highest"))
        .select("language", "ngram", baseline_contribution.alias("usual_share"))
    )


def _build_bloom_filters(
    typical_ngrams: DataFrame, num_languages: int, cells: int
) -> np.ndarray:
    """Build one Bloom filter per language, each a row of `cells` packed bits.

    The filters are built together, partitioned into stripes of cells. Cell indices are hashes, so
    the stripes stay balanced even with few languages or skewed n-gram counts.
    """
    stripe_width = min(cells, _STRIPE_CELLS)

    def compute_bit_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in _bloom_indices(
                batch["ngram"].to_numpy().view(np.uint64), cells
            ):
                yield pa.record_batch(
                    {
                        "language": batch["language"],
                        "stripe": indices // stripe_width,
                        "place": indices % stripe_width,
                    }
                )

    def fill_stripe(positions: pa.Table) -> pa.Table:
        bits = np.zeros((num_languages, stripe_width), bool)
        bits[positions["language"].to_numpy(), positions["place"].to_numpy()] = True
        return pa.table(
            {"stripe": positions["stripe"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    bit_positions = typical_ngrams.mapInArrow(
        compute_bit_positions, "language int, stripe long, place long"
    )
    stripes = bit_positions.groupBy("stripe").applyInArrow(
        fill_stripe, "stripe long, bits binary"
    )
    filters = np.zeros(
        (num_languages, cells // stripe_width, stripe_width // 8), np.uint8
    )
    for stripe, bits in stripes.collect():
        filters[:, stripe] = np.frombuffer(bits, np.uint8).reshape(num_languages, -1)
    return filters.reshape(num_languages, cells // 8)


def fit_filters(
    documents: DataFrame,
    documents_per_language: int = DOCUMENTS_PER_LANGUAGE,
    cells: int = FILTER_CELLS,
) -> LanguageFilters:
    """Fit language filters on `text` and `lang`, ignoring rows that are missing either.

    Larger languages are downsampled to about `documents_per_language` rows by hashing `doc_id`.
    Duplicate texts count once. Each filter uses `cells` bits, which must be a power of two. To
    bound the broadcast size, more than `MAX_LANGUAGES` languages raises a ValueError.
    """
    labelled = documents.select(
        "doc_id", F.col("lang").cast("string"), text_or_empty().alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    doc_counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .toArrow()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    language_lookup = doc_counts.append_column(
        "language", pa.array(range(len(doc_counts)), pa.int32())
    )
    examples = (
        labelled.join(
            F.broadcast(documents.sparkSession.createDataFrame(language_lookup)), "lang"
        )
        .filter(F.pmod(F.xxhash64("doc_id"), F.col("count")) < documents_per_language)
        .select("language", "text")
        .distinct()
    )
    typical_ngrams = _select_typical_ngrams(examples)
    filters = _build_bloom_filters(typical_ngrams, len(doc_counts), cells)
    baseline_by_language = dict(
        typical_ngrams.groupBy("language").sum("usual_share").collect()
    )
    fitted_ids = np.flatnonzero(filters.any(axis=1))
    masks = np.zeros((cells, (len(fitted_ids) + 7) // 8), np.uint8)
    fill_ratios = []
    for n, language_id in enumerate(fitted_ids):
        bits = np.unpackbits(filters[language_id])
        masks[:, n // 8] |= bits << n % 8
        fill_ratios.append(bits.mean())
    languages = doc_counts["lang"].take(fitted_ids).to_pylist()
    baseline_rates = np.array(
        [baseline_by_language[language_id] for language_id in fitted_ids]
    )
    return LanguageFilters(
        languages, masks, np.array(fill_ratios) ** _NUM_HASHES, baseline_rates
    )


def _predict_language(filters: LanguageFilters) -> Column:
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return filters.predict(texts)

    return predict(text_or_empty())


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` (that language's n-gram hit rate) for every row.

    Predictions use only the text, in full. Ties go to the language that sorts first. The result is
    "und" with score 0 if the text is null or has no letters, or if no language was fitted.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input produces
    empty output.
    """
    predictions = documents.select(
        F.col("doc_id").cast("long"), _predict_language(filters).alias("found")
    )
    return predictions.select("doc_id", "found.lang_pred", "found.score")


def filter_known_languages(
    documents: DataFrame, filters: LanguageFilters, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return, unchanged, the rows whose text contains letters and matches the fitted languages.

    A text's 3- and 4-gram hit rate must reach half of some language's baseline (less for short
    texts), or 80% across all languages combined. In either case it must also reach `min_score`.
    If no language was fitted, there is no baseline and every text containing a letter is kept.
    """

    @F.arrow_udf("boolean")
    def is_known_language(texts: pa.Array) -> pa.Array:
        return pa.array(filters.knows(texts, min_score))

    return documents.filter(is_known_language(text_or_empty()))
