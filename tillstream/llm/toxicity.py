"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on labelled tokens. When only document labels are available, token labels are
derived first by tagging, in toxic documents, the words and stems that distinguish them (cues).
Forward-backward marginals then give each word's probability of being toxic. Consecutive likely
toxic words form spans, and a logistic calibration maps a text's marginals to its score.

Training uses a bounded sample. Scoring reads every word of every text and needs no shuffle.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import (
    select_id_and_text,
    offsets_to_segment_ids,
    text_chunks,
)
from tillstream.llm.crf import forward_backward, minimize, tagging_loss
from tillstream.llm.words import ROLLING_HASH_BASE, Words, mix_hashes, split_words
from tillstream.sources.workspace import materialize

MAX_DOCUMENTS = 20_000
MAX_SEQUENCES = 16_000

_CHUNK_BYTES = 2**20
_STEM_LENGTHS = range(4, 9)
_PASSAGE_WORDS = 12

# Minimum toxic document count, precision and log-likelihood ratio for a feature to be a cue.
_CUE_DOCUMENTS = 3
_CUE_PRECISION = 0.7
_CUE_EVIDENCE = 6.0
_MAX_CUES = 100_000

# A document's top cues are those whose evidence is within this factor of its strongest cue.
_LEAD_RATIO = 3

_WEIGHT_DECAY = 0.02
_CLEAN_BIAS = -12.0

# Prior weights for the `_document_features` columns: one clearly toxic word makes a text toxic.
_CALIBRATION_PRIOR = np.array([-4.0, 2.0, 3.0, 0.0, 0.0])


def _feature_hashes(words: Words) -> np.ndarray:
    """Return a row of word and stem hashes per distinct word, with 0 where a stem is too long."""
    starts = words.limits[:-1]
    lengths = np.diff(words.limits)
    positions = (np.arange(len(words.letters)) - np.repeat(starts, lengths)).astype(
        np.uint64
    )
    prefix_sums = np.append(
        np.uint64(0),
        np.cumsum(mix_hashes(words.letters + positions * ROLLING_HASH_BASE)),
    )
    columns = [mix_hashes(prefix_sums[starts + lengths] - prefix_sums[starts])]
    for length in _STEM_LENGTHS:
        stem_hashes = (
            prefix_sums.take(starts + length, mode="clip") - prefix_sums[starts]
        )
        columns.append(stem_hashes * (lengths >= length))
    return np.column_stack(columns).view(np.int64)


class Tagger(NamedTuple):
    """A fitted CRF, with one weight per known feature and a trailing 0 for unknown features."""

    features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each token is toxic, given its whole text."""
        hashes = _feature_hashes(words)
        weights = self.weights[self.features.get_indexer(hashes.ravel())].reshape(
            hashes.shape
        )
        emissions = (self.bias + weights.sum(axis=1))[words.codes]
        return forward_backward(emissions, self.coupling, words.bounds).toxic


class ToxicityModel(NamedTuple):
    tagger: Tagger
    link: np.ndarray = _CALIBRATION_PRIOR


def fit_tagger(tagged: DataFrame, max_sequences: int = MAX_SEQUENCES) -> Tagger:
    """Fit the CRF by penalised maximum likelihood on passages with `tokens` and `toxic` arrays.

    At most `max_sequences` passages, sampled by hash, are collected to the driver for training.
    """
    passages = tagged.select("tokens", "toxic").dropna().distinct()
    sample = (
        passages.orderBy(F.xxhash64("tokens", "toxic")).limit(max_sequences).toArrow()
    )
    tokens, labels = (column.combine_chunks() for column in sample.columns)
    words = split_words(tokens.flatten().fill_null(""))
    tags = np.repeat(
        np.asarray(labels.flatten().fill_null(False), float), np.diff(words.bounds)
    )
    bounds = words.bounds[tokens.offsets.to_numpy() if len(tokens) else [0]]

    hashes = _feature_hashes(words)
    features = pd.Index(np.unique(hashes[hashes != 0]))
    word_ids, columns = np.nonzero(hashes)
    feature_ids = features.get_indexer(hashes[word_ids, columns])
    prior = np.append(np.zeros(len(features)), [_CLEAN_BIAS, 0])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, coupling = params[-2:]
        emissions = (
            bias + np.bincount(word_ids, params[feature_ids], len(hashes))[words.codes]
        )
        loss, token_grad, coupling_grad = tagging_loss(
            emissions, coupling, bounds, tags
        )
        word_grad = np.bincount(words.codes, token_grad, len(hashes))
        feature_grad = np.bincount(feature_ids, word_grad[word_ids], len(features))
        gradient = np.append(feature_grad, [word_grad.sum(), coupling_grad])
        delta = params - prior
        return (
            loss + _WEIGHT_DECAY * (delta @ delta) / 2,
            gradient + _WEIGHT_DECAY * delta,
        )

    fitted = minimize(loss_and_gradient, prior)
    return Tagger(features, np.append(fitted[:-2], 0), *fitted[-2:])


def _text_feature_pairs(
    words: Words, feature_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, feature) index pairs from per-word feature ids, ignoring -1."""
    keys = (
        feature_ids[words.codes] << 32 | offsets_to_segment_ids(words.bounds)[:, None]
    ).ravel()
    keys = np.sort(keys[keys >= 0])
    keys = keys[np.diff(keys, prepend=-1) > 0]
    return keys & 0xFFFFFFFF, keys >> 32


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        hashes = _feature_hashes(words)
        feature_ids, features = pd.factorize(hashes.ravel())
        text_idx, feature_idx = _text_feature_pairs(
            words, np.where(hashes != 0, feature_ids.reshape(hashes.shape), -1)
        )
        is_toxic = np.asarray(chunk["toxic"])[text_idx]
        yield pa.record_batch(
            {
                "feature": features,
                "toxic": np.bincount(feature_idx[is_toxic], minlength=len(features)),
                "clean": np.bincount(feature_idx[~is_toxic], minlength=len(features)),
            }
        )


def _top_toxic_features(
    evidence: pd.Series, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(chunk["text"])
        hashes = _feature_hashes(words)
        feature_ids = evidence.index.get_indexer(hashes.ravel()).reshape(hashes.shape)
        text_idx, cue_idx = _text_feature_pairs(words, feature_ids)
        scores = evidence.to_numpy()[cue_idx]
        max_scores = np.zeros(len(chunk))
        np.maximum.at(max_scores, text_idx, scores)
        top_cues = cue_idx[scores * _LEAD_RATIO >= max_scores[text_idx]]
        yield pa.record_batch({"feature": evidence.index.to_numpy()[top_cues]})


def _select_toxic_features(examples: DataFrame) -> np.ndarray:
    """Select the features that predict a toxic document label.

    Rare words in a heavily duplicated toxic text also occur only in toxic documents. These spurious
    cues are filtered out because they always co-occur with a much stronger one.
    """
    base_rate = examples.agg((F.count_if("toxic") + 1) / (F.count("*") + 2)).first()[0]
    toxic, clean = F.col("toxic"), F.col("clean")
    precision = toxic / (toxic + clean + 0.5)
    log_ratio = toxic * F.log(precision / base_rate) + clean * F.log(
        (1 - precision) / (1 - base_rate)
    )
    candidates = (
        examples.mapInArrow(_count_features, "feature long, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(
            (toxic >= _CUE_DOCUMENTS)
            & (precision >= max(_CUE_PRECISION, (1 + base_rate) / 2))
        )
        .select("feature", log_ratio.alias("evidence"))
        .where(F.col("evidence") >= _CUE_EVIDENCE)
        .orderBy(F.desc("evidence"), "feature")
        .limit(_MAX_CUES)
    )
    evidence = candidates.toArrow().to_pandas().set_index("feature")["evidence"]
    top_cues = examples.where(toxic).mapInArrow(
        partial(_top_toxic_features, evidence), "feature long"
    )
    return (
        top_cues.groupBy("feature")
        .count()
        .where("count > 1")
        .toArrow()["feature"]
        .to_numpy()
    )


def _tag_passages(
    cues: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tag every passage with a cue, plus one sampled passage per text for negative examples."""
    schema = pa.schema({"tokens": pa.list_(pa.string()), "toxic": pa.list_(pa.bool_())})
    for chunk in text_chunks(batches):
        words, passages = split_words(chunk["text"]), []
        is_cue = np.isin(_feature_hashes(words), cues).any(axis=1)[words.codes]
        ends = words.starts + np.diff(words.limits)[words.codes]
        for row, text_start, text_end in zip(
            chunk.to_pylist(), words.bounds, words.bounds[1:]
        ):
            text, is_toxic = row["text"], row["toxic"]
            sampled_position = zlib.crc32(text.encode()) % max(text_end - text_start, 1)
            positions = np.append(
                np.flatnonzero(is_cue[text_start:text_end]), sampled_position
            )
            for start in (
                text_start + np.unique(positions // _PASSAGE_WORDS) * _PASSAGE_WORDS
            ):
                window = slice(start, min(start + _PASSAGE_WORDS, text_end))
                tokens = [text[a:b] for a, b in zip(words.starts[window], ends[window])]
                passages.append(
                    {"tokens": tokens, "toxic": (is_cue[window] & is_toxic).tolist()}
                )
        yield pa.RecordBatch.from_pylist(passages, schema)


def label_tokens(examples: DataFrame) -> DataFrame:
    """Derive passages of `tokens` with per-token `toxic` tags from document `toxic` labels."""
    tag_batches = partial(_tag_passages, _select_toxic_features(examples))
    return examples.mapInArrow(
        tag_batches, "tokens array<string>, toxic array<boolean>"
    )


def _document_features(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, expected toxic count, max marginal, density, length."""
    text_idx = offsets_to_segment_ids(words.bounds)
    lengths = np.diff(words.bounds)
    expected = np.bincount(text_idx, marginals, len(lengths))
    max_marginal = np.zeros(len(lengths))
    np.maximum.at(max_marginal, text_idx, marginals)
    per_thousand = 1000 * expected / np.maximum(lengths, 1)
    columns = [
        np.log1p(expected),
        max_marginal,
        np.log1p(per_thousand),
        np.log1p(lengths / 100),
    ]
    return np.column_stack([np.ones(len(lengths)), *columns])


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_calibration(examples: DataFrame, tagger: Tagger) -> np.ndarray:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            words = split_words(chunk["text"])
            rows = np.column_stack(
                [_document_features(words, tagger.marginals(words)), chunk["toxic"]]
            )
            yield pa.record_batch({"row": rows.round(6).tolist()})

    rows = (
        examples.mapInArrow(extract_features, "row array<double>")
        .toArrow()["row"]
        .to_pylist()
    )
    training_data = np.array(sorted(rows)).reshape(-1, len(_CALIBRATION_PRIOR) + 1)
    features = training_data[:, :-1]
    labels = training_data[:, -1]

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ weights
        delta = weights - _CALIBRATION_PRIOR
        loss = np.logaddexp(0, logits).sum() - logits @ labels + delta @ delta / 2
        return loss, (_logistic(logits) - labels) @ features + delta

    return minimize(loss_and_gradient, _CALIBRATION_PRIOR)


def fit_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_sequences: int = MAX_SEQUENCES,
) -> ToxicityModel:
    """Train on the documents that have an entry in `labels` (`doc_id`, `toxic` 0 or 1).

    At most `max_documents` ids, sampled by hash, are used. Null labels and ids are dropped, texts
    are deduplicated, and conflicting labels resolve to toxic. Without any toxic examples, the model
    gives every text a low score.
    """
    sampled_labels = (
        labels.select("doc_id", F.col("toxic").cast("boolean"))
        .dropna()
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(max_documents)
    )
    examples = materialize(
        select_id_and_text(documents)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    tagger = fit_tagger(label_tokens(examples), max_sequences)
    return ToxicityModel(tagger, _fit_calibration(examples, tagger))


def _toxic_spans(words: Words, marginals: np.ndarray) -> pa.ListArray:
    """Return each text's spans of consecutive words with a toxic probability of at least 0.5."""
    toxic_idx = np.flatnonzero(marginals >= 0.5)
    text_idx = np.searchsorted(words.bounds, toxic_idx, side="right") - 1
    span_starts = np.flatnonzero(np.diff(toxic_idx + text_idx, prepend=-2) > 1)
    last_idx = np.maximum.reduceat(toxic_idx, span_starts)
    spans = {
        "start": words.starts[toxic_idx[span_starts]],
        "end": words.starts[last_idx] + np.diff(words.limits)[words.codes[last_idx]],
        "probability": np.maximum.reduceat(marginals[toxic_idx], span_starts).round(6),
    }
    offsets = np.searchsorted(
        text_idx[span_starts], np.arange(len(words.bounds))
    ).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, pa.record_batch(spans).to_struct_array())


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, and `spans` of (start, end, probability) per row.

    Offsets are in code points and end-exclusive. The score depends only on the text, which is never
    truncated. Texts that are null or have no words score as clean and have no spans. Duplicate rows
    and null ids are preserved, other columns are ignored, and empty input gives empty output.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            words = split_words(chunk["text"])
            marginals = model.tagger.marginals(words)
            scores = _logistic(_document_features(words, marginals) @ model.link).round(
                6
            )
            spans = _toxic_spans(words, marginals)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "score": scores, "spans": spans}
            )

    span_type = "struct<start: long, end: long, probability: double>"
    schema = f"doc_id long, score double, spans array<{span_type}>"
    return select_id_and_text(documents).mapInArrow(score_batches, schema)
