"""Resample a corpus to target domain and source weights, using only DataFrame functions.

A document's source is known, but its domain is unknown and may be ambiguous. A naive Bayes classifier trained on
a labelled table gives each document a posterior over the domains, and its tokens are attributed to each domain
in that proportion. Projected gradient descent then fits a nonnegative sampling *rate* (expected number of copies)
for each document, so that the expected token totals match the targets in the least-squares sense.

    profile = compute_domain_posteriors(docs, labelled)
    domains, sources = compute_natural_shares(profile)
    mixed = resample(docs, fit_rates(profile, apply_temperature(domains), apply_temperature(sources)))
"""

import logging
import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    pmod,
    posexplode_outer,
    sequence,
    split,
    sqrt,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from costloom.errors import IntegrityError
from costloom.llm.frames import broadcast_if_small, array_literal, materialize_sample
from costloom.operators.joins import null_safe_join
from costloom.sources.scratch import materialize, measures, release, scope

log = logging.getLogger(__name__)

MAX_DOMAINS = 64

# Feature hashing bounds the classifier's size regardless of the vocabulary.
_NUM_FEATURES = 1 << 16

_ROW_KEY = ("doc_id", "source", "text_hash")

# Nonmonotone line search: the safe step size always decreases the objective. A larger step is rejected if its
# objective exceeds the maximum over this many previous iterates.
_SAFE_STEP, _REMEMBERED_POINTS = 0.5, 10

# Maximum number of copies of a row generated by one task.
_COPIES_PER_CHUNK = 1000


def compute_domain_posteriors(
    docs: DataFrame, labelled: DataFrame, max_labelled: int = 20_000
) -> DataFrame:
    """Return one row per distinct document with its ``tokens``, ``copies`` and ``posterior`` (a map keyed by domain).

    ``labelled`` (doc_id, domain) provides labels for a subset of ``docs`` (doc_id, text, source). The classifier is
    trained on a hash-based sample of at most ``max_labelled`` of them. Labels with a null field are ignored, and a
    document with several labels uses the last one alphabetically. Tokens are whitespace-separated words. A null or
    empty text has no tokens, and its posterior equals the prior. The map is empty if no documents are labelled.
    Texts are never truncated. Empty input gives an empty result, and extra columns are ignored.
    """
    texts = docs.select("doc_id", "source", "text", xxhash64("text").alias("text_hash"))
    labels_by_doc = (
        labelled.filter("domain IS NOT NULL")
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
    )
    train_labels = materialize_sample(
        labels_by_doc.agg(expr("max(string(domain)) AS domain")), "doc_id", max_labelled
    )
    priors = dict(
        train_labels.groupBy("domain").count().orderBy("domain").take(MAX_DOMAINS + 1)
    )
    if len(priors) > MAX_DOMAINS:
        raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")
    model = _compute_log_likelihoods(
        texts.join(broadcast_if_small(train_labels), "doc_id"), list(priors)
    )
    release(train_labels)

    # Naive Bayes assumes words are independent, which makes it overconfident. Scale the log-likelihood so that it
    # grows with the square root of the word count.
    scores = [
        math.log(prior)
        + zeroifnull(
            try_divide(F.sum(f"domain_{i}"), sqrt(count("word") * _count_copies()))
        )
        for i, prior in enumerate(priors.values())
    ]
    words = texts.select(*_ROW_KEY, posexplode_outer(_words()).alias("place", "word"))
    return materialize(
        words.join(broadcast(model), _hash_feature() == model["feature"], "left")
        .groupBy(*_ROW_KEY)
        .agg(
            _count_copies().alias("copies"),
            (count("word") / _count_copies()).cast("bigint").alias("tokens"),
            array(*scores).cast("array<double>").alias("scores"),
        )
        .withColumn(
            "odds", expr("transform(scores, score -> exp(score - array_max(scores)))")
        )
        .withColumn(
            "shares",
            expr(
                "transform(odds, own -> own / aggregate(odds, 0D, (sum, one) -> sum + one))"
            ),
        )
        .withColumn(
            "posterior",
            map_from_arrays(array_literal(list(priors), "string"), "shares"),
        )
        .drop("scores", "odds", "shares")
    )


def compute_natural_shares(profile: DataFrame) -> tuple[dict[str, float], DataFrame]:
    """Return expected token shares by domain (a dict) and by source (a DataFrame of ``source`` and ``weight``)."""
    weighted = profile.selectExpr(
        "source", "posterior", "tokens * copies AS weight"
    ).filter("weight > 0")
    memberships = weighted.select(
        "weight", explode_outer("posterior").alias("domain", "share")
    )
    domains = dict(
        memberships.groupBy("domain").agg(expr("sum(weight * nvl(share, 1))")).collect()
    )
    sources = weighted.groupBy("source").agg(
        (F.sum("weight") / (sum(domains.values()) or 1)).alias("weight")
    )
    domains.pop(None, None)
    return _normalize_weights(domains), sources


def apply_temperature[Shares: (dict, DataFrame)](
    shares: Shares, exponent: float = 0.5
) -> Shares:
    """Temperature-scale ``shares`` into target weights: exponent 1 keeps the natural shares, and 0 is uniform."""
    if isinstance(shares, DataFrame):
        return shares.withColumn("weight", col("weight") ** exponent)
    return _normalize_weights({name: share**exponent for name, share in shares.items()})


def fit_rates(
    profile: DataFrame,
    domain_weights: Mapping[str, float],
    source_weights: Mapping[str | None, float] | DataFrame | None = None,
    total_tokens: float | None = None,
    tolerance: float = 1e-3,
    most_steps: int = 1000,
) -> DataFrame:
    """Add the sampling ``rate`` and the residual error, ``misfit``, to the output of :func:`compute_domain_posteriors`.

    ``source_weights`` is a mapping or, to scale to any number of sources, a DataFrame of ``source`` and ``weight``.
    Both sets of weights are scaled to ``total_tokens``, which defaults to the corpus's token count. Unlisted domains
    and sources have weight 0; the source ``None`` is a catch-all for unlisted sources.

    The objective is the sum of squared errors of the token totals, each divided by its natural total, plus a
    regularization term: ``tolerance`` times the token-weighted squared distance from uniform rates. Rates therefore
    stay as close to uniform as possible, and give the best fit when the targets conflict with each other or the data.
    ``misfit`` is the square root of the remaining error per token, and is the same in every row. The solver stops when
    the totals are within ``tolerance`` of the optimum, and raises :class:`IntegrityError` if it has not converged
    after ``most_steps`` steps.

    If the corpus has no tokens, every rate is 1. Empty input gives an empty result. Existing ``rate`` and ``misfit``
    columns are overwritten; all other columns are preserved.
    """
    sources = _build_source_weights(profile.sparkSession, source_weights)
    if min([measures(sources)["least"] or 0, *domain_weights.values()]) < 0:
        raise ValueError("weights may not be negative")
    first_row = profile.select(map_keys("posterior")).first()
    domains = first_row[0] if first_row and domain_weights else []
    shares = {f"share_{i}": col("posterior")[name] for i, name in enumerate(domains)}
    packed = profile.select(
        struct("*").alias("row"),
        "source",
        "posterior",
        expr("tokens * copies AS weight"),
    )
    pool_names = broadcast_if_small(sources).select("pool")
    pooled = packed.withColumns(shares).join(pool_names, expr("source = pool"), "left")

    with scope() as scratch:
        domain_aggs = {name: F.sum(col("weight") * col(name)) for name in shares}
        features = materialize(
            pooled.select("pool", "weight", *shares),
            tokens=F.sum("weight"),
            **domain_aggs,
        )
        tokens = measures(features)["tokens"]
        if not tokens:
            return profile.withColumns({"rate": lit(1.0), "misfit": lit(0.0)})
        token_budget = tokens if total_tokens is None else total_tokens
        targets = [
            token_budget * _normalize_weights(domain_weights).get(name, 0)
            for name in domains
        ]
        domain_sizes = [max(measures(features)[name], 1) for name in shares]
        solver = _ProjectedGradientDescent(
            features,
            measures(sources)["rows"] + 1,
            token_budget / tokens,
            domain_sizes,
            targets,
            tolerance,
        )
        pool_targets = sources.withColumn(
            "target", col("weight") * (token_budget / (measures(sources)["total"] or 1))
        )
        solution = solver.minimum(
            pool_targets, tolerance**2 * token_budget**2 / tokens, most_steps
        )
        scratch.keep(solution.pools)

    rate = solver.rate(solution.offsets)
    with_offsets = null_safe_join(
        pooled, broadcast_if_small(solution.pools).select("pool", "offset"), ["pool"]
    )
    row = (
        col("row")
        .withField("rate", rate)
        .withField("misfit", lit(math.sqrt(solution.missed / tokens)))
    )
    return with_offsets.select(row.alias("row")).select("row.*")


def resample(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Replicate each row, with all its columns, according to its rate, using hash-based stochastic rounding.

    The output is deterministic for a given input and ``seed``. Duplicate rows get the same number of copies, and the
    join on doc_id and source is null-safe. Empty input gives an empty result. The maximum number of copies is logged,
    and heavily replicated rows are split across several tasks.
    """
    uniform_draw = pmod(xxhash64(lit(seed), *_ROW_KEY), 1 << 30) / (1 << 30)
    copy_counts = rates.select(
        *_ROW_KEY, floor(col("rate") + uniform_draw).alias("times")
    ).filter("times > 0")
    draws = materialize(copy_counts, most=zeroifnull(F.max("times")))
    log.info(
        "drawing %s different rows, each at most %s times",
        measures(draws)["rows"],
        measures(draws)["most"],
    )
    join_condition = expr(
        "d.doc_id <=> r.doc_id AND d.source <=> r.source AND d.text_hash = r.text_hash"
    )
    packed = docs.select(
        "doc_id",
        "source",
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    sampled = (
        packed.alias("d")
        .join(broadcast_if_small(draws).alias("r"), join_condition)
        .select("row", "times", "r.text_hash")
    )
    if measures(draws)["most"] > _COPIES_PER_CHUNK:
        is_skewed = col("times") > _COPIES_PER_CHUNK
        chunks = sampled.filter(is_skewed).withColumn(
            "times", expr(f"explode(sequence(times, 1, -{_COPIES_PER_CHUNK}))")
        )
        repartitioned = chunks.repartition(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            "text_hash",
            "times",
        )
        sampled = sampled.filter(~is_skewed).union(
            repartitioned.withColumn("times", least("times", lit(_COPIES_PER_CHUNK)))
        )
    return sampled.select("row", explode(sequence(lit(1), "times"))).select("row.*")


def _build_source_weights(
    spark: SparkSession, weights: Mapping[str | None, float] | DataFrame | None
) -> DataFrame:
    """Materialize the ``weight`` of each ``pool``, which is either a listed source or null for all other sources."""
    if not isinstance(weights, DataFrame):
        records = [
            {"source": name, "weight": float(weight)}
            for name, weight in (weights or {None: 1}).items()
        ]
        entries = array_literal(records, "struct<source: string, weight: double>")
        weights = spark.range(1, numPartitions=1).select(inline(entries))
    pools = weights.groupBy(col("source").alias("pool")).agg(
        expr("double(coalesce(sum(weight), 0)) AS weight")
    )
    return materialize(pools, total=F.sum("weight"), least=F.min("weight"))


class _DescentState(NamedTuple):
    """One iterate: the offset and gradient (``slope``) of each domain and materialized pool, plus aggregate metrics.

    ``steepness`` is the squared gradient norm, and ``agreement`` is the dot product with the previous gradient.
    ``height`` is the dual objective being minimized, and ``missed`` is the weighted sum of squared errors.
    """

    pools: DataFrame
    offsets: list[float]
    slopes: list[float]
    steepness: float = math.inf
    agreement: float = 0.0
    height: float = math.inf
    missed: float = math.inf


class _ProjectedGradientDescent(NamedTuple):
    """Projected gradient descent with lazy projection (Nesterov, 2009) on the sampling rates of the ``fixed`` rows.

    The gradient of a rate is its pool's gradient plus the share-weighted gradients of its domains. Updates therefore
    accumulate in one offset per pool and domain, and each rate is the uniform rate minus its offsets, clipped at zero.
    Each step reads the documents but writes only the pools. Step sizes follow the Barzilai-Borwein method.
    """

    fixed: DataFrame
    most_pools: int
    equal_rate: float
    sizes: list[float]
    targets: list[float]
    pull: float

    def rate(self, offsets: Sequence[float]) -> Column:
        """Build the sampling rate expression from a row's domain shares and its pool's ``offset`` column."""
        total_offset = sum(
            (col(f"share_{i}") * offset for i, offset in enumerate(offsets)),
            col("offset"),
        )
        return greatest(self.equal_rate - total_offset, lit(0.0))

    def minimum(
        self, pool_targets: DataFrame, flat: float, most_steps: int
    ) -> _DescentState:
        """Return the first iterate whose squared gradient norm is at most ``flat``."""
        zeros = [0.0] * len(self.sizes)
        state = self._step(
            _DescentState(
                pool_targets.selectExpr("*", "0D AS offset", "0D AS slope"),
                zeros,
                zeros,
            ),
            0,
        )
        objectives = [state.height]
        step_size = _SAFE_STEP
        steps = 0
        while state.steepness > flat:
            if (steps := steps + 1) > most_steps:
                raise IntegrityError(
                    f"the rates have not converged in {most_steps} steps"
                )
            candidate = self._step(state, step_size)
            if step_size > _SAFE_STEP and candidate.height > max(
                objectives[-_REMEMBERED_POINTS:]
            ):
                release(candidate.pools)
                step_size = max(step_size / 4, _SAFE_STEP)
                continue
            grad_diff_sq = (
                state.steepness - 2 * candidate.agreement + candidate.steepness
            )
            step_size = (
                step_size * (state.steepness - candidate.agreement) / grad_diff_sq
                if grad_diff_sq > 0
                else math.inf
            )
            release(state.pools)
            state = candidate
            step_size = min(max(step_size, _SAFE_STEP), 1 / self.pull)
            objectives.append(state.height)
        log.info("the rates converged in %s steps", steps)
        return state

    def _step(self, start: _DescentState, size: float) -> _DescentState:
        offsets = [
            offset + size * grad for offset, grad in zip(start.offsets, start.slopes)
        ]
        updated = start.pools.select(
            "pool",
            "target",
            (col("offset") + size * col("slope")).alias("offset"),
            "slope",
        )
        rows = (
            null_safe_join(self.fixed, updated, ["pool"], "left")
            .fillna(0)
            .withColumn("rate", self.rate(offsets))
        )
        share_columns = [f"share_{i}" for i in range(len(offsets))]
        totals = rows.groupBy(
            "pool", "target", "offset", col("slope").alias("before")
        ).agg(
            expr("sum(weight) AS size"),
            expr("sum(weight * rate * rate) AS squares"),
            expr(
                "zeroifnull(try_divide(sum(weight * rate) - target, sum(weight))) AS error"
            ),
            *(expr(f"sum(weight * rate * {name}) AS {name}") for name in share_columns),
        )
        columns = map(col, ("size", "target", "offset", "error", "slope", "before"))
        pools = materialize(
            totals.withColumn(
                "slope", col("error") - self.pull * col("offset")
            ).coalesce(self.most_pools),
            **{name: F.sum(term) for name, term in self._terms(*columns).items()},
            **{name: F.sum(name) for name in ("squares", *share_columns)},
        )

        sums = measures(pools)
        errors = [
            (sums[name] - target) / tokens
            for name, target, tokens in zip(share_columns, self.targets, self.sizes)
        ]
        grads = [error - self.pull * offset for error, offset in zip(errors, offsets)]
        parts = [
            sums,
            *map(
                self._terms,
                self.sizes,
                self.targets,
                offsets,
                errors,
                grads,
                start.slopes,
            ),
        ]
        grad_norm_sq, grad_dot, objective, squared_error = (
            sum(part[name] for part in parts) for name in _DescentState._fields[3:]
        )
        return _DescentState(
            pools,
            offsets,
            grads,
            grad_norm_sq,
            grad_dot,
            objective + sums["squares"] / 2,
            squared_error,
        )

    def _terms[N: (float, Column)](
        self, size: N, target: N, offset: N, error: N, grad: N, before: N
    ) -> dict[str, N]:
        """Return one pool's or domain's contribution to the aggregate metrics. ``before`` is its previous gradient."""
        return {
            "steepness": size * grad * grad,
            "agreement": size * grad * before,
            "height": offset * (target + self.pull * size * offset / 2),
            "missed": size * error * error,
        }


def _compute_log_likelihoods(examples: DataFrame, domains: Sequence[str]) -> DataFrame:
    """Compute the log-likelihood ratio of each ``feature`` in ``domain_N`` relative to all domains combined."""
    words = examples.select("domain", explode(_words()).alias("word"))
    names = [f"domain_{i}" for i in range(len(domains))]
    domain_aggs = (
        count_if(col("domain") == domain).alias(name)
        for domain, name in zip(domains, names)
    )
    counts = materialize(
        words.groupBy(_hash_feature().alias("feature")).agg(
            count("*").alias("all"), *domain_aggs
        )
    )
    total, *sizes = (
        size or 0 for size in counts.agg(F.sum("all"), *map(F.sum, names)).first()
    )
    # Smooth each domain's counts by adding 1% of the counts across all domains.
    smoothed = (
        F.log((col(name) / col("all") + 0.01) * total / (size + 0.01 * total)).alias(
            name
        )
        for name, size in zip(names, sizes)
    )
    return counts.select("feature", *smoothed)


def _words() -> Column:
    return array_remove(split(lower("text"), r"\s+"), "")


def _hash_feature() -> Column:
    return pmod(F.hash("word"), _NUM_FEATURES)


def _count_copies() -> Column:
    return count_if(coalesce("place", lit(0)) == 0)


def _normalize_weights[Name](weights: Mapping[Name, float]) -> dict[Name, float]:
    total = sum(weights.values())
    return {name: weight / total for name, weight in weights.items()} if total else {}
