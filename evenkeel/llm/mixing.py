"""Resample a corpus to target mixture weights, with soft assignment of documents to domains.

Each document has a membership vector: its posterior for each domain, and 1 for its source. Sampled at rate ``r``,
it contributes an expected ``r * tokens * memberships`` to the domain and source token totals. The rates are
fitted by least squares on these totals, using accelerated projected gradient descent to keep each rate nonnegative
(Beck and Teboulle, 2009). Rates have no upper bound unless the caller sets one.

Residuals are preconditioned with the inverse Gram matrix of the memberships, so a step size of 1 works for both large
and small groups. Each document has a single source, so the source block of that matrix is diagonal and is eliminated:
only a domain-by-domain matrix is inverted, and the sources stay in a DataFrame regardless of their cardinality.

Each step updates a document's rate by the dot product of its posteriors and a domain step vector, plus a per-source
scalar. These steps and a final per-source scale factor are the entire fitted state. Tasks replay them to compute
document rates, so each step needs one scan of a narrow table and failed tasks can safely be retried.
"""

import logging
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    least,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    transform,
    when,
    xxhash64,
)

from evenkeel.llm.classifiers.domains import DomainModel, predict_domains
from evenkeel.llm.common.arrays import flatten_lists, slice_by_text_bytes
from evenkeel.llm.common.frames import SLICE_BYTES, temp_column_name, text_or_empty
from evenkeel.operators.joins import salted_join, equi_join
from evenkeel.session import create_small_dataframe
from evenkeel.storage.scratch import materialize

log = logging.getLogger(__name__)

_SAMPLING_RATE_SCHEMA = (
    "struct<n_tokens: long, posteriors: array<double>, rate: double>"
)
_SAMPLING_HASH_RANGE = 1 << 53
# Up to this many sources, steps are inlined in the query plan as literals. Above it, an equivalent join is used.
_MOST_LISTED_SOURCES = 64


@dataclass(frozen=True)
class Mixture:
    """Fitted parameters for computing sampling rates.

    Attributes:
        steps, targets, expected: indexed by ``classifier`` domain; the last two are token counts.
        sources: one row per ``source`` with nonzero ``tokens``, with its ``steps``, ``scale``, ``target`` and
            ``expected``.
    """

    classifier: DomainModel
    first_rate: float
    max_rate: float
    steps: tuple[np.ndarray, ...]
    targets: np.ndarray
    expected: np.ndarray
    sources: DataFrame


def fit_mixture(
    docs: DataFrame,
    classifier: DomainModel,
    domain_weights: Mapping[str, float],
    source_weights: Mapping[str | None, float] | None = None,
    *,
    source_exponent: float = 1.0,
    size: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 60,
    source_col: str = "source",
    text_col: str = "text",
) -> Mixture:
    """Fit sampling rates for ``docs`` so that each domain and source gets its target token share in expectation.

    Weights are relative. Every source has its own target, including the null source. Missing domain or source weights
    default to 0, and the weight of a group with no tokens is redistributed proportionally. If no weighted group has
    tokens, the existing shares are preserved. Where source determines domain, the source targets take precedence.
    Infeasible targets are approximated and a warning is logged; compare ``expected`` with the targets to see the gap.

    Args:
        source_weights: defaults to each source's token count raised to the power of ``source_exponent``.
        size: the mixture's token count as a multiple of the token count of ``docs``.
        max_rate: the maximum sampling rate per document; unbounded by default. Each source's target is capped at
            this multiple of its token count, and the excess is redistributed proportionally.
        tolerance: the fraction of all tokens that may be allocated to the wrong domain or source. Fitting also
            stops when a step reallocates less than a tenth of that.
    """
    if (
        size <= 0
        or max_rate <= 0
        or min([0, *domain_weights.values(), *(source_weights or {}).values()]) < 0
    ):
        raise ValueError("size and max_rate must be positive, and no weight negative")
    predictions_df = docs.select(
        col(source_col).cast("string").alias("source"),
        predict_domains(classifier, text_col).alias("m"),
    )
    rows = materialize(predictions_df.select("source", "m.*")).filter("tokens > 0")
    num_domains = len(classifier.domains)
    initial_rate = float(min(size, max_rate))

    sources = _compute_source_weights(
        rows, num_domains, source_weights, source_exponent
    )
    total_weight, domain_tokens = sources.agg(
        F.sum("weight"), _weighted_sum("posteriors", col("tokens"), num_domains)
    ).first()
    domain_tokens = np.array(domain_tokens)
    initial_tokens = col("tokens") * initial_rate
    target = (
        _source_target(sources, size * domain_tokens.sum(), total_weight, max_rate)
        if total_weight
        else initial_tokens
    )
    sources = sources.withColumns(
        {
            "target": target,
            "expected": initial_tokens,
            "before": initial_tokens,
            "steps": _double_array_literal([]),
            "scale": lit(1.0),
        }
    )
    targets = size * _allocate_tokens(
        [domain_weights.get(domain, 0) for domain in classifier.domains], domain_tokens
    )
    initial_mixture = Mixture(
        classifier,
        initial_rate,
        max_rate,
        (),
        targets,
        initial_rate * domain_tokens,
        sources,
    )
    return (
        _run_projected_gradient(
            rows, initial_mixture, tolerance * targets.sum(), max_steps
        )
        if domain_tokens.any()
        else initial_mixture
    )


def assign_sampling_rates(
    docs: DataFrame,
    mixture: Mixture,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Add or replace the ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` columns.

    ``copies`` is the rate stochastically rounded using a hash of the ID and text, so it is unbiased and reproducible
    across runs. Tokens are the words of the full text; a null or empty text has none, and its rate is based on its
    source and the priors. If a row's source had no tokens during fitting, its rate depends only on its posteriors.
    Duplicate rows count separately and get identical results. Empty input produces empty output.
    """
    sampling_col = temp_column_name()
    rates_df = _with_sampling_rate(docs, mixture, sampling_col, source_col, text_col)
    new_columns = {
        name: col(sampling_col)[name] for name in ("n_tokens", "posteriors", "rate")
    }
    return rates_df.withColumns(
        new_columns | {"copies": _copies(new_columns["rate"], seed, id_col, text_col)}
    ).drop(sampling_col)


def resample(
    docs: DataFrame,
    mixture: Mixture,
    *,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, ``copies`` times as computed by ``assign_sampling_rates``.

    The rows are shuffled only if the sources table is too large for Spark to broadcast.
    """
    sampling_col = temp_column_name()
    copy_col = temp_column_name()
    rates_df = _with_sampling_rate(docs, mixture, sampling_col, source_col, text_col)
    copies = _copies(col(sampling_col)["rate"], seed, id_col, text_col)
    return rates_df.withColumn(copy_col, explode(array_repeat(lit(True), copies))).drop(
        sampling_col, copy_col
    )


def _compute_source_weights(
    rows: DataFrame,
    num_domains: int,
    weights: Mapping[str | None, float] | None,
    exponent: float,
) -> DataFrame:
    """Return each ``source`` with its total ``tokens``, token-weighted mean ``posteriors`` and ``weight``."""
    posterior_sums = _weighted_sum("posteriors", col("tokens"), num_domains)
    totals_df = rows.groupBy("source").agg(
        F.sum("tokens").alias("tokens"), posterior_sums.alias("posteriors")
    )
    sources = totals_df.withColumn(
        "posteriors", transform("posteriors", lambda total: total / col("tokens"))
    )
    if not weights:
        return materialize(sources.withColumn("weight", F.pow("tokens", exponent)))
    weights_df = create_small_dataframe(
        rows.sparkSession, weights.items(), "source string, weight double"
    )
    return materialize(
        equi_join(sources, weights_df, ["source"], "left", null_safe=True).fillna(
            {"weight": 0}
        )
    )


def _source_target(
    sources: DataFrame, token_budget: float, total_weight: float, max_rate: float
) -> Column:
    """Allocate ``token_budget`` across ``sources`` by weight, capping each at ``max_rate`` times its token count."""
    cap = col("tokens") * max_rate
    allocation = col("weight") * (token_budget / total_weight)
    prev_num_capped = 0
    while math.isfinite(max_rate):
        is_capped = allocation > cap
        num_capped, capped_tokens, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        allocation = col("weight") * ((token_budget - capped_tokens) / uncapped_weight)
        prev_num_capped = num_capped
    return least(allocation, cap)


def _allocate_tokens(weights: Sequence[float], tokens: np.ndarray) -> np.ndarray:
    """Allocate the sum of ``tokens`` across the non-empty groups in proportion to ``weights``."""
    weights = np.where(tokens > 0, weights, 0)
    return tokens.sum() * weights / weights.sum() if weights.any() else tokens


def _run_projected_gradient(
    rows: DataFrame, mixture: Mixture, token_tolerance: float, max_steps: int
) -> Mixture:
    """Run projected gradient descent until the allocation error is within ``token_tolerance`` or progress stalls."""
    num_domains = len(mixture.targets)
    preconditioner = _compute_domain_preconditioner(rows, mixture.sources, num_domains)
    sources = mixture.sources.withColumn(
        "taken", transform("posteriors", lambda mean: mean * col("expected"))
    )
    for iteration in count():
        residual = col("target") - _extrapolate(
            col("expected"), col("before"), iteration
        )
        totals = sources.agg(
            _weighted_sum("taken", lit(1), num_domains).alias("taken"),
            _weighted_sum("posteriors", residual, num_domains).alias("through_sources"),
            expr("sum(abs(target - expected))").alias("missed"),
            expr("sum(abs(expected - before))").alias("moved"),
        ).first()
        prev_expected = mixture.expected
        mixture = replace(mixture, expected=np.array(totals.taken), sources=sources)
        # Halve the L1 distance: each misallocated token counts once as a surplus and once as a deficit.
        error = max(totals.missed, np.abs(mixture.targets - mixture.expected).sum()) / 2
        delta = max(totals.moved, np.abs(mixture.expected - prev_expected).sum()) / 2
        if error <= token_tolerance:
            return mixture
        if (iteration and delta <= token_tolerance / 10) or iteration >= max_steps:
            return _finalize_unconverged_fit(mixture, token_tolerance)

        step = preconditioner @ (
            mixture.targets
            - _extrapolate(mixture.expected, prev_expected, iteration)
            - totals.through_sources
        )
        domain_contribution = sum(
            col("posteriors")[i] * value for i, value in enumerate(step.tolist())
        )
        sources = sources.withColumn(
            "steps",
            array_append("steps", residual / col("tokens") - domain_contribution),
        )
        mixture = replace(mixture, steps=(*mixture.steps, step), sources=sources)
        sources = _compute_expected_tokens(rows, mixture)


def _finalize_unconverged_fit(mixture: Mixture, token_tolerance: float) -> Mixture:
    """Scale down sources that exceed their targets, and warn if the remaining error is above the tolerance.

    Each step meets every source target before negative rates are clipped to 0. Clipping adds tokens, and the excess
    can be large when the domain targets are infeasible.
    """
    scale = when(
        col("expected") > col("target"), col("target") / col("expected")
    ).otherwise(1.0)
    sources = (
        mixture.sources.withColumn("scale", scale)
        .withColumn("expected", col("expected") * col("scale"))
        .withColumn("taken", transform("taken", lambda tokens: tokens * col("scale")))
    )
    domain_tokens, source_error = sources.agg(
        _weighted_sum("taken", lit(1), len(mixture.targets)),
        expr("sum(abs(target - expected))"),
    ).first()
    expected = np.array(domain_tokens)
    if (
        max(source_error, np.abs(mixture.targets - expected).sum()) / 2
        > token_tolerance
    ):
        log.warning(
            "the mixture misses its targets: the domains %s get %s of %s tokens, and the sources lack %.0f",
            mixture.classifier.domains,
            expected.round(),
            mixture.targets.round(),
            source_error,
        )
    return replace(mixture, expected=expected, sources=sources)


def _compute_domain_preconditioner(
    rows: DataFrame, sources: DataFrame, num_domains: int
) -> np.ndarray:
    """Return the pseudoinverse of the posteriors' within-source scatter matrix (the Schur complement)."""

    def compute_gram_matrix(df: DataFrame) -> np.ndarray:
        by_domain = df.select("tokens", "posteriors", posexplode("posteriors")).groupBy(
            "pos"
        )
        products_df = by_domain.agg(
            _weighted_sum("posteriors", col("tokens") * col("col"), num_domains)
        )
        return np.array([values for _, values in sorted(products_df.collect())])

    total_gram = compute_gram_matrix(rows)
    eigenvalues, eigenvectors = np.linalg.eigh(
        total_gram - compute_gram_matrix(sources)
    )
    above_cutoff = eigenvalues > 1e-10 * total_gram.sum()
    return (eigenvectors[:, above_cutoff] / eigenvalues[above_cutoff]) @ eigenvectors[
        :, above_cutoff
    ].T


def _compute_expected_tokens(rows: DataFrame, mixture: Mixture) -> DataFrame:
    """Update each source's expected tokens at the current rates, by domain (``taken``) and in total (``expected``)."""
    rate = arrow_udf(_make_rate_function(mixture), "double")("posteriors", "steps")
    doc_tokens_df = _with_source_steps(rows, mixture, "steps", "source").withColumn(
        "taken", col("tokens") * rate
    )
    domain_tokens = _weighted_sum("posteriors", col("taken"), len(mixture.targets))
    totals_df = doc_tokens_df.groupBy("source").agg(
        F.sum("taken").alias("expected"), domain_tokens.alias("taken")
    )
    previous_df = mixture.sources.drop("before", "taken").withColumnRenamed(
        "expected", "before"
    )
    return materialize(equi_join(previous_df, totals_df, ["source"], null_safe=True))


def _weighted_sum(array_col: str, weight: Column, length: int) -> Column:
    """Return an aggregate expression that sums an array column element-wise, weighting each row by ``weight``."""
    return array(
        *(coalesce(F.sum(col(array_col)[i] * weight), lit(0.0)) for i in range(length))
    )


def _double_array_literal(values: Sequence[float]) -> Column:
    return expr(f"array({', '.join(f'{value!r}D' for value in values)})").cast(
        "array<double>"
    )


def _extrapolate(
    current: np.ndarray | Column, before: np.ndarray | Column, iteration: int
) -> np.ndarray | Column:
    return current + max(iteration - 1, 0) / (iteration + 2) * (current - before)


def _make_rate_function(mixture: Mixture) -> Callable[[pa.Array, pa.Array], pa.Array]:
    """Build the executor-side function that computes sampling rates from posteriors and per-source steps."""
    initial_rate = mixture.first_rate
    max_rate = mixture.max_rate
    steps = mixture.steps
    num_domains = len(mixture.targets)

    def compute_rates(posteriors: pa.Array, source_steps: pa.Array) -> pa.Array:
        memberships = flatten_lists(posteriors)[0].reshape(len(posteriors), num_domains)
        source_params = flatten_lists(source_steps)[0].reshape(
            len(posteriors), len(steps) + 1
        )
        rates = prev_rates = np.full(len(posteriors), initial_rate)
        for iteration, step in enumerate(steps):
            extrapolated = _extrapolate(rates, prev_rates, iteration)
            rates, prev_rates = (
                np.clip(
                    extrapolated + memberships @ step + source_params[:, iteration],
                    0,
                    max_rate,
                ),
                rates,
            )
        return pa.array(rates * source_params[:, -1])

    return compute_rates


def _with_source_steps(
    rows: DataFrame, mixture: Mixture, name: str, source_col: str
) -> DataFrame:
    """Add array column ``name`` with the source's steps followed by its scale. Unseen sources get 0s and scale 1."""
    source = col(source_col).cast("string")
    sources = mixture.sources.select(
        "source", array_append("steps", col("scale")).alias("steps")
    )
    default_steps = _double_array_literal([0.0] * len(mixture.steps) + [1.0])
    source_rows = sources.take(_MOST_LISTED_SOURCES + 1)
    if len(source_rows) <= _MOST_LISTED_SOURCES:
        cases = (
            when(source.eqNullSafe(row.source), _double_array_literal(row.steps))
            for row in source_rows
        )
        return rows.withColumn(name, coalesce(*cases, default_steps))
    join_key = temp_column_name()
    joined_df = salted_join(
        rows.withColumn(join_key, source),
        sources.toDF(join_key, name),
        [join_key],
        "left",
        null_safe=True,
    )
    return joined_df.withColumn(name, coalesce(name, default_steps)).drop(join_key)


def _with_sampling_rate(
    docs: DataFrame, mixture: Mixture, name: str, source_col: str, text_col: str
) -> DataFrame:
    predict = mixture.classifier.judge
    compute_rates = _make_rate_function(mixture)

    def score_batch(texts: pa.Array, source_steps: pa.Array) -> pa.Array:
        predictions = pa.concat_arrays(
            [predict(texts[chunk]) for chunk in slice_by_text_bytes(texts, SLICE_BYTES)]
        )
        token_counts, posteriors = predictions.flatten()
        rates = compute_rates(posteriors, source_steps)
        return pa.StructArray.from_arrays(
            [token_counts, posteriors, rates], ["n_tokens", "posteriors", "rate"]
        )

    sampling_struct = arrow_udf(score_batch, _SAMPLING_RATE_SCHEMA)(
        make_valid_utf8(text_or_empty(text_col)), name
    )
    return _with_source_steps(docs, mixture, name, source_col).withColumn(
        name, sampling_struct
    )


def _copies(rate: Column, seed: int, id_col: str, text_col: str) -> Column:
    uniform_draw = (
        pmod(
            xxhash64(lit(seed), id_col, text_or_empty(text_col)),
            lit(_SAMPLING_HASH_RANGE),
        )
        / _SAMPLING_HASH_RANGE
    )
    return (floor(rate) + (uniform_draw < rate % 1).cast("int")).cast("int")
