"""Temperature sampling: flatten the token distribution across sources and sample a mixture with those weights.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 keeps the original
distribution, and 0 makes it uniform. Everything uses DataFrame operations; sources are never collected to the driver.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    transform,
    xxhash64,
)

from answermill.llm.corpus import join_on_document_key, document_key, text_or_empty
from answermill.llm.running_totals import shuffled_offsets
from answermill.operators.grouping import join_skewed
from answermill.workspace import stage

# A single aggregation evaluates every midpoint that this many bisection steps could visit.
_BISECTIONS_PER_PASS = 7
_PASSES = 3
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixtureConfig:
    """Targets and limits for sampling a mixture.

    `budget_share` is the mixture size as a multiple of the corpus token count. Weights are flattened until their
    normalised entropy reaches `target_entropy`, provided that no source is read more than `max_epochs` times.
    A target of 1 therefore flattens them as far as the epoch limit allows.
    """

    budget_share: float = 0.9
    target_entropy: float = 0.99
    max_epochs: float = 4.0
    documents_per_block: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.budget_share <= self.max_epochs:
            raise ValueError(
                "the budget must lie between nothing and max_epochs times the corpus"
            )
        if not 0 <= self.target_entropy <= 1 or self.documents_per_block < 1:
            raise ValueError(
                "target_entropy must lie between 0 and 1, and a block must hold a document"
            )


def word_token_count() -> Column:
    """Return the default token count: the number of words plus one end-of-document token."""
    return regexp_count(text_or_empty(), lit(r"\S+")) + 1


def find_exponent(sources: DataFrame, config: MixtureConfig) -> float:
    """Bisect for the smallest exponent that exceeds neither the target entropy nor the epoch limit.

    Entropy and the maximum epoch count both decrease as the exponent increases.
    `sources` has one row per source with its `source_tokens`.
    """
    low = 0.0
    high = 1.0
    steps = 1 << _BISECTIONS_PER_PASS
    for _ in range(_PASSES):
        trials = _evaluate_exponents(sources, low, (high - low) / steps, steps)
        if not trials or not _exceeds_limits(trials[0], config):
            return low
        left, right = 0, steps
        while right - left > 1:
            middle = (left + right) // 2
            left, right = (
                (middle, right)
                if _exceeds_limits(trials[middle], config)
                else (left, middle)
            )
        low = trials[left].exponent
        high = trials[right].exponent
    return high


def _evaluate_exponents(
    sources: DataFrame, start: float, step_size: float, steps: int
) -> list[Row]:
    exponents = transform(
        sequence(lit(0), lit(steps)), lambda step: step * step_size + start
    )
    trials = sources.select("source_tokens", explode(exponents).alias("exponent"))
    metrics = (
        trials.withColumn("mass", F.pow("source_tokens", "exponent"))
        .groupBy("exponent")
        .agg(
            expr("ln(sum(mass)) - sum(mass * ln(mass)) / sum(mass) AS entropy"),
            expr(
                "max(mass / source_tokens) / sum(mass) * sum(source_tokens) AS greatest_boost"
            ),
            expr("count(*) AS sources"),
        )
    )
    return sorted(metrics.collect())


def _exceeds_limits(trial: Row, config: MixtureConfig) -> bool:
    excess_entropy = trial.entropy - config.target_entropy * math.log(trial.sources)
    return (
        max(
            excess_entropy,
            trial.greatest_boost * config.budget_share - config.max_epochs,
        )
        > _TOLERANCE
    )


def compute_source_quotas(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add the `exponent`, each source's normalised `weight`, and its `quota` of the token budget."""
    exponent = find_exponent(sources, config)
    mass = F.pow("source_tokens", lit(exponent))
    total_mass, total_tokens = sources.select(
        F.sum(mass), F.sum("source_tokens")
    ).first()
    weight = mass / (total_mass or 1.0)
    quota = F.round(weight * (config.budget_share * (total_tokens or 0))).cast("long")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def sample_mixture(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Sample a mixture, returning one metadata row for each time a document is sampled.

    Each source's documents are hashed into blocks. Every epoch reads the blocks in a new permutation, and sampling
    stops before the first document that would exceed the source's quota. A source therefore falls short of its quota
    by less than one document, and the sample counts of its documents differ by at most one.

    The columns are `key`, `source`, `n_tokens`, `epoch`, `block`, `token_offset` within the source's stream,
    `progress` from 0 to 1 (sort by it to interleave the sources evenly), `weight`, `quota` and `exponent`.
    A null source forms its own group, and duplicate rows count once. Every document counts as at least one token,
    even if `token_count` is null.
    """
    n_tokens = (
        greatest(word_token_count() if token_count is None else token_count, lit(1))
        .cast("long")
        .alias("n_tokens")
    )
    doc_sizes = stage(
        docs.select(
            document_key("source"), struct("source").alias("origin"), n_tokens
        ).distinct()
    )
    sources = stage(
        doc_sizes.groupBy("origin").agg(
            count("*").alias("count"), F.sum("n_tokens").alias("source_tokens")
        )
    )
    seed = lit(config.seed)

    block = pmod(xxhash64("key", seed), ceil(col("count") / config.documents_per_block))
    block_window = Window.partitionBy("origin", "block").orderBy(
        xxhash64(seed, "key"), "key"
    )
    doc_positions = join_skewed(
        doc_sizes,
        compute_source_quotas(sources, config),
        ["origin"],
        ["key"],
        sizes=sources,
    )
    doc_positions = stage(
        doc_positions.withColumn("block", block).withColumn(
            "end", F.sum("n_tokens").over(block_window)
        )
    )

    blocks = doc_positions.groupBy("origin", "block", "source_tokens", "quota").agg(
        F.sum("n_tokens").alias("size")
    )
    epoch_blocks = blocks.selectExpr(
        "origin",
        "block",
        "size",
        "explode(sequence(0, int(quota DIV source_tokens))) epoch",
    )
    block_offsets = shuffled_offsets(
        epoch_blocks, ["origin", "epoch"], "size", ["origin", "epoch", "block", seed]
    )
    samples = doc_positions.join(block_offsets, ["origin", "block"])
    samples = samples.withColumn(
        "token_offset", expr("epoch * source_tokens + offset + end - n_tokens")
    )
    return samples.filter("token_offset + n_tokens <= quota").selectExpr(
        *("key", "origin.source", "n_tokens", "epoch", "block", "token_offset"),
        *(
            "(token_offset + n_tokens / 2) / quota AS progress",
            "weight",
            "quota",
            "exponent",
        ),
    )


def mix_documents(
    docs: DataFrame,
    config: MixtureConfig = MixtureConfig(),
    token_count: Column | None = None,
) -> DataFrame:
    """Return each document unchanged, as many times as `sample_mixture` samples it. The text is shuffled once."""
    sampled_keys = stage(sample_mixture(docs, config, token_count).select("key"))
    return join_on_document_key(
        docs, sampled_keys, "inner", document_key("source"), once=True
    )
