"""The insults here are nonsense words, made up for the tests."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import collect_rows, read_rows
from tillstream.llm import crf, jobs, toxicity

INSULTS = ["grubwort", "grubworm", "grubwax", "zyxfiend"]
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rng, rows = random.Random(5), []
    for n in range(400):
        words = generate_text(n, rng.randint(5, 200)).split()
        for _ in range(rng.randint(1, 3) * (n % 5 == 0)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((1000 + n, " ".join(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    labels += [(1, 1), (2, 0), (3, None), (None, 1), (8, 0), (8, 0), (77, 1)]
    documents_df = make_documents_df(spark, rows + EDGE_CASE_ROWS)
    return toxicity.fit_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    emissions = np.random.default_rng(1).normal(0, 3, 17)
    bounds = np.array([0, 1, 1, 8, 17])
    marginals = []
    expected_pairs = 0
    log_partition = 0
    for start, end in pairwise(bounds):
        tags = np.array(list(product([0, 1], repeat=end - start)))
        toxic_pair_counts = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ emissions[start:end] + coupling * toxic_pair_counts)
        marginals += list(weights @ tags / weights.sum())
        expected_pairs += weights @ toxic_pair_counts / weights.sum()
        log_partition += np.log(weights.sum())
    posterior = crf.forward_backward(emissions, coupling, bounds)
    assert posterior.toxic == pytest.approx(marginals)
    assert posterior.toxic_after_toxic.sum() == pytest.approx(expected_pairs)
    assert posterior.log_partition == pytest.approx(log_partition)


@pytest.mark.parametrize("coupling", [-40.0, 40.0])
def test_forward_backward_is_numerically_stable(coupling):
    emissions = np.repeat([500.0, -500.0, 500.0], 100_000)
    marginals = crf.forward_backward(
        emissions, coupling, np.array([0, len(emissions)])
    ).toxic
    assert ((marginals >= 0) & (marginals <= 1)).all()


def test_tagger_learns_multi_token_spans(spark):
    passages = []
    for n in range(200):
        prefix = generate_text(n, 5).split()
        suffix = generate_text(-n - 1, 5).split()
        phrase = ["utter", "grubwort"] if n % 2 else ["utter"]
        tags = [False] * 5 + [n % 2 == 1] * len(phrase) + [False] * 5
        passages.append(([*prefix, *phrase, *suffix], tags))
    training_df = spark.createDataFrame(
        passages, "tokens array<string>, toxic array<boolean>"
    )
    fitted_model = toxicity.ToxicityModel(toxicity.fit_tagger(training_df))
    texts = [(1, "ka utter, grubwort lo"), (2, "ka utter lo")]
    predictions = toxicity.score_toxicity(
        make_documents_df(spark, texts), fitted_model
    ).collect()
    assert [[span[:2] for span in row.spans] for row in predictions] == [[(3, 18)], []]


def test_learns_toxic_spans_from_document_labels(spark, model):
    text = f"😀 {generate_text(7000, 20)} ZyxFiend! {generate_text(7001, 20)} grubwart"
    rows = [
        (1, text),
        (2, f"grubwax {generate_text(7002, 30)}"),
        (3, generate_text(7003, 50)),
    ]
    predictions = toxicity.score_toxicity(
        make_documents_df(spark, rows).coalesce(1), model
    ).collect()
    span_texts = [
        [text[start:end] for start, end, _ in row.spans]
        for (_, text), row in zip(rows, predictions)
    ]
    assert span_texts == [["ZyxFiend", "grubwart"], ["grubwax"], []]
    assert [round(row.score) for row in predictions] == [1, 1, 0]


def test_edge_case_rows_are_not_flagged(spark, model, spread_thin):
    predictions = toxicity.score_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS), model
    ).collect()
    assert [row.doc_id for row in predictions] == [
        doc_id for doc_id, _ in EDGE_CASE_ROWS
    ]
    assert all(
        0 <= row.score < jobs.TOXICITY_THRESHOLD and not row.spans
        for row in predictions
    )
    assert toxicity.score_toxicity(make_documents_df(spark, []), model).isEmpty()


def test_scores_are_low_without_training_labels(spark):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    baseline_model = toxicity.fit_model(
        documents_df, spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert all(
        row.score < 0.1
        for row in toxicity.score_toxicity(documents_df, baseline_model).collect()
    )


def test_job_has_high_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    outcomes = [
        (labels[row["doc_id"]], row["predicted"])
        for row in collect_rows(jobs.toxicity_scores(spark, data_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert (
        true_pos / (true_pos + false_neg) > 0.9
        and true_pos / (true_pos + false_pos) > 0.9
    )
