import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from evenkeel.llm import jobs, mixing
from evenkeel.llm.classifiers.domains import fit_domain_model
from evenkeel.llm.mixing import assign_sampling_rates, fit_mixture, resample
from tests.llm.support import generate_text, table, with_conflicting_columns
from tests.support import assert_rows_equal, records, rows

SCHEMA = "doc_id long, text string, source string, domain string"
SYLLABLES = {"law": "lex ius par dom", "art": "col hue ink oil"}


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus skewed towards law and one source; every fourth text mixes both domains and is unlabelled."""
    rng = random.Random(0)
    data = []
    for doc_id in range(800):
        domain = rng.choice(["law"] * 5 + ["art"]) if doc_id % 4 else None
        parts = [
            generate_text(rng, rng.randint(10, 40), SYLLABLES[name])
            for name in ([domain] if domain else SYLLABLES)
        ]
        data.append(
            (
                doc_id,
                " ".join(parts),
                rng.choice(["big", "big", "big", "small", None]),
                domain,
            )
        )
    data += [
        (-1, None, "big", None),
        (-2, "", None, None),
        (None, "lex", "big", "law"),
        data[1],
    ]
    return with_conflicting_columns(
        table(
            spark,
            [*data, (-3, generate_text(rng, 3000, SYLLABLES["law"]), "big", None)],
            SCHEMA,
        )
    )


@pytest.fixture(scope="module")
def classifier(docs):
    return fit_domain_model(docs, docs, ["law", "art", "absent"])


@pytest.fixture(scope="module")
def long_tail(spark):
    """Build a corpus of one source with a third of the tokens, 20 medium sources and 100 small ones totalling 1%."""
    rng = random.Random(0)
    source_sizes = [("hot", 200, 200), *((f"middle {i}", 20, 200) for i in range(20))]
    source_sizes += [(f"small {i}", 2, 6) for i in range(100)]
    data = [
        (generate_text(rng, num_words, SYLLABLES["law" if i % 3 else "art"]), source)
        for source, num_docs, num_words in source_sizes
        for i in range(num_docs)
    ]
    return table(spark, [(i, *row, None) for i, row in enumerate(data)], SCHEMA)


def tokens_by_source(rate_rows, weight_col=None):
    tokens = Counter()
    for row in rate_rows:
        tokens[row["source"]] += row["n_tokens"] * (
            row[weight_col] if weight_col else 1
        )
    return tokens


def compute_token_shares(rate_rows, weight_col="rate"):
    """Return the share of tokens per domain and per source, weighted by ``weight_col``."""
    tokens = np.array([row["n_tokens"] * row[weight_col] for row in rate_rows])
    by_source = Counter()
    for row, row_tokens in zip(rate_rows, tokens):
        by_source[row["source"]] += row_tokens / tokens.sum()
    return tokens @ [row["posteriors"] for row in rate_rows] / tokens.sum(), dict(
        by_source
    )


def test_bounded_rates_meet_domain_and_source_targets(docs, classifier):
    weights = {"law": 2, "art": 2, "absent": 9}, {"big": 3, "small": 2, "unseen": 9}
    mixture = fit_mixture(docs, classifier, *weights, size=0.6, max_rate=2)
    rate_rows = records(assign_sampling_rates(docs, mixture))
    by_domain, by_source = compute_token_shares(rate_rows)
    assert classifier.domains == ("law", "art") and len(mixture.steps) > 1
    assert by_domain == pytest.approx([0.5, 0.5], abs=1e-3)
    assert by_source == pytest.approx({"big": 0.6, "small": 0.4, None: 0}, abs=1e-3)
    mean_rate = np.average(
        [row["rate"] for row in rate_rows],
        weights=[row["n_tokens"] for row in rate_rows],
    )
    assert mean_rate == pytest.approx(0.6, abs=1e-3)
    assert all(
        0 <= row["rate"] <= 2 and abs(row["copies"] - row["rate"]) < 1
        for row in rate_rows
    )
    assert any(0.2 < row["posteriors"][0] < 0.8 for row in rate_rows)
    assert compute_token_shares(rate_rows, "copies")[0] == pytest.approx(
        by_domain, abs=0.08
    )

    resampled_df = resample(docs.repartition(3), mixture)
    assert resampled_df.dtypes == docs.dtypes
    assert rows(resampled_df.select("doc_id")) == rows(
        [(row["doc_id"],) for row in rate_rows for _ in range(row["copies"])]
    )


def test_infeasible_target_saturates_rates_and_reports_shortfall(docs, classifier):
    mixture = fit_mixture(docs, classifier, {"art": 1}, max_rate=1.5, max_steps=8)
    art_rows = [
        row
        for row in records(assign_sampling_rates(docs, mixture))
        if row["domain"] == "art"
    ]
    assert mixture.expected[1] < mixture.targets[1] and all(
        row["rate"] == 1.5 for row in art_rows
    )


def test_resampling_is_noop_without_labels_or_rows(spark, docs):
    empty_df = table(spark, [], SCHEMA)
    untrained_model = fit_domain_model(docs, empty_df, ["law"])
    assert set(
        rows(
            assign_sampling_rates(
                docs, fit_mixture(docs, untrained_model, {"law": 1})
            ).select("copies")
        )
    ) == {(1,)}
    assert (
        rows(resample(empty_df, fit_mixture(empty_df, untrained_model, {"law": 1})))
        == []
    )


def test_high_cardinality_sources_each_meet_their_target(
    spark, as_if_large, classifier
):
    rng = random.Random(0)
    sources = ["hot"] * 600 + [None] * 3 + [f"site {i // 3}" for i in range(1200)]
    texts = (
        generate_text(rng, rng.randint(20, 40), SYLLABLES["law" if i % 3 else "art"])
        for i in range(len(sources))
    )
    docs = table(
        spark, [(i, *row, None) for i, row in enumerate(zip(texts, sources))], SCHEMA
    )
    docs = with_conflicting_columns(docs).withColumns(
        {"_salt": lit("mine"), "_salts": lit("mine")}
    )
    rate_rows = records(
        assign_sampling_rates(
            docs,
            fit_mixture(docs, classifier, {"law": 1, "art": 1}, source_exponent=0.5),
        )
    )
    tokens = Counter()
    for row in rate_rows:
        tokens[row["source"]] += row["n_tokens"]
    total_weight = sum(total**0.5 for total in tokens.values())
    by_domain, by_source = compute_token_shares(rate_rows)
    assert by_domain == pytest.approx([0.5, 0.5], abs=1e-3)
    assert by_source == pytest.approx(
        {source: total**0.5 / total_weight for source, total in tokens.items()},
        rel=1e-3,
    )
    assert len(rate_rows) == len(sources) and all(
        row["_salt"] == row["_salts"] == "mine" for row in rate_rows
    )


def test_long_tail_sources_are_upsampled_to_meet_targets(long_tail, classifier, caplog):
    mixture = fit_mixture(
        long_tail, classifier, {"law": 1, "art": 1}, source_exponent=0.3
    )
    rate_rows = records(assign_sampling_rates(long_tail, mixture))
    input_tokens = tokens_by_source(rate_rows)
    sampled_tokens = tokens_by_source(rate_rows, "rate")
    tokens_per_weight = input_tokens.total() / sum(
        tokens**0.3 for tokens in input_tokens.values()
    )
    assert sampled_tokens.total() == pytest.approx(input_tokens.total(), rel=1e-3)
    assert sampled_tokens == pytest.approx(
        {
            source: tokens**0.3 * tokens_per_weight
            for source, tokens in input_tokens.items()
        },
        rel=1e-3,
    )
    assert compute_token_shares(rate_rows)[0] == pytest.approx([0.5, 0.5], abs=1e-3)
    assert (
        mixture.expected == pytest.approx(mixture.targets, rel=1e-3)
        and "misses" not in caplog.text
    )

    copy_counts = Counter(
        doc_id for (doc_id,) in rows(resample(long_tail, mixture).select("doc_id"))
    )
    assert (
        copy_counts == Counter({row["doc_id"]: row["copies"] for row in rate_rows})
        and max(copy_counts.values()) > 40
    )


def test_tokens_capped_by_max_rate_are_redistributed_to_other_sources(
    long_tail, classifier
):
    mixture = fit_mixture(
        long_tail, classifier, {"law": 1, "art": 1}, source_exponent=0.3, max_rate=4
    )
    rate_rows = records(assign_sampling_rates(long_tail, mixture))
    input_tokens = tokens_by_source(rate_rows)
    sampled_tokens = tokens_by_source(rate_rows, "rate")
    assert sampled_tokens.total() == pytest.approx(input_tokens.total(), rel=1e-3)
    assert sampled_tokens["small 0"] == pytest.approx(
        4 * input_tokens["small 0"], rel=1e-2
    ) and all(row["rate"] <= 4 for row in rate_rows)
    assert sampled_tokens["hot"] / sampled_tokens["middle 0"] == pytest.approx(
        10**0.3, rel=1e-3
    )
    assert compute_token_shares(rate_rows)[0] == pytest.approx([0.5, 0.5], abs=1e-3)


def test_infeasible_domain_targets_are_logged_without_oversampling_sources(
    spark, classifier, caplog
):
    data = [
        (i, SYLLABLES[name], name, None) for i, name in enumerate(["law", "art"] * 50)
    ]
    docs = table(spark, [*data, (-1, "unknown", "law", None)], SCHEMA)
    mixture = fit_mixture(
        docs, classifier, {"law": 1, "art": 3}, {"law": 3, "art": 1}, max_steps=4
    )
    rate_rows = records(assign_sampling_rates(docs, mixture))
    total_tokens = tokens_by_source(rate_rows).total()
    sampled_tokens = tokens_by_source(rate_rows, "rate")
    assert sampled_tokens == pytest.approx(
        {"law": 0.75 * total_tokens, "art": 0.25 * total_tokens}
    )
    assert sampled_tokens == pytest.approx(
        dict(rows(mixture.sources.select("source", "expected")))
    )
    assert (
        mixture.expected
        == pytest.approx(compute_token_shares(rate_rows)[0] * total_tokens)
        and "misses" in caplog.text
    )


def test_inline_source_lookup_and_join_give_same_rates(docs, classifier, monkeypatch):
    train_df = docs.filter("source is distinct from 'small'")
    mixture = fit_mixture(
        train_df, classifier, {"law": 2, "art": 1}, {None: 1, "big": 2}, max_steps=1
    )
    inline_rates = rows(
        assign_sampling_rates(docs, mixture).select("doc_id", "source", "rate")
    )
    unseen_rows = records(
        assign_sampling_rates(docs.filter("source = 'small'"), mixture)
    )
    assert unseen_rows and all(
        row["rate"] == pytest.approx(1 + mixture.steps[0] @ row["posteriors"])
        for row in unseen_rows
    )
    monkeypatch.setattr(mixing, "_MOST_LISTED_SOURCES", 0)
    assert_rows_equal(
        assign_sampling_rates(docs, mixture).select("doc_id", "source", "rate"),
        inline_rates,
    )


def test_source_targets_take_precedence_when_source_determines_domain(
    spark, classifier
):
    docs = table(
        spark,
        [(i, SYLLABLES[name], name, None) for i, name in enumerate(["law", "art"] * 5)],
        SCHEMA,
    )
    mixture = fit_mixture(docs, classifier, {"law": 1, "art": 3}, {"law": 3, "art": 1})
    assert compute_token_shares(records(assign_sampling_rates(docs, mixture)))[
        1
    ] == pytest.approx({"law": 0.75, "art": 0.25})


def test_job_meets_target_language_weights(spark, medium_dir):
    rate_rows = records(jobs.source_mixing(spark, medium_dir))
    total_tokens = sum(row["n_tokens"] for row in rate_rows)
    for language, weight in jobs.LANGUAGE_WEIGHTS.items():
        sampled_tokens = sum(
            row["n_tokens"] * row["rate"]
            for row in rate_rows
            if row["lang"] == language
        )
        assert sampled_tokens / total_tokens == pytest.approx(weight, abs=0.02)
