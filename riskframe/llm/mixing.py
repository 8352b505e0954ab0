"""Mix sources to target weights using full replication and Pareto order sampling (Rosén, 1997).

A source with a sampling rate of 2.3 contributes two copies of every document, plus a sample for the remaining 0.3 of
its words. The sample is stratified by document size, with each stratum's sample size fixed in advance. Within a
stratum, inclusion probabilities are proportional to size. Documents are ranked by the ratio of random odds to
inclusion odds, and those with the lowest ratios are selected.

The sampling plan holds one cutoff per stratum, so the texts are scanned twice and never sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import AliasedFrame, materialise
from riskframe.operators.joins import lookup
from riskframe.operators.ordered import running_totals, with_row_index

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sizes within a stratum differ by at most 9%, so fixing the document count nearly fixes the word count.
BANDS_PER_DOUBLING = 8
STRATUM_COLUMNS = ["source_key", "band"]

# Process strata by descending document size, carrying the accumulated rounding error (in words) into each quota.
QUOTAS_SQL = """
    aggregate(
        bands,
        named_struct('owed', 0d, 'quotas', cast(array() as array<bigint>)),
        (so_far, band) -> named_struct(
            'owed', {owed} - least({quota} * band.drawn_size, band.words),
            'quotas', concat(so_far.quotas, array({quota}))
        )
    ).quotas
""".format(
    owed="so_far.owed + fraction * band.words",
    quota="greatest(0, least(band.n, bigint(round((so_far.owed + fraction * band.words) / band.drawn_size))))",
)
# Random odds divided by the odds of the inclusion probability, quota * size / words. Probabilities >= 1 rank first.
PARETO_RANK_SQL = "draw / (1 - draw) * (try_divide(words, double(quota) * size) - 1)"


def _source_key(source_col: str) -> Column:
    """Build a non-null join key that sorts sources by code point, nulls last."""
    return F.coalesce(
        F.concat(F.lit("0"), F.col(source_col).cast("string")), F.lit("1")
    ).alias("source_key")


def _with_sampling_columns(docs: AliasedFrame, seed: int) -> DataFrame:
    """Add the stratum columns, ``size``, and ``draw``, a deterministic value in (0, 1) hashed from the row and seed."""
    row_hash = F.pmod(
        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), F.lit(2**52)
    )
    sized_docs = docs.rows.select(
        "*",
        _source_key(docs["source"]),
        F.coalesce(F.regexp_count(docs["text"], F.lit(WORD_PATTERN)), F.lit(0))
        .cast("bigint")
        .alias("size"),
        ((row_hash + 0.5) / 2**52).alias("draw"),
    )
    return sized_docs.withColumn(
        "band", F.coalesce(F.floor(F.log2("size") * BANDS_PER_DOUBLING), F.lit(-1))
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = with_row_index(
        docs.select("source", _source_key("source")).distinct(),
        [],
        ["source_key"],
        "position",
    )
    cycle_index = (F.col("position") % len(cycle)).cast("int")
    return sources.select(
        "source",
        F.get(F.lit([float(weight) for weight in cycle]), cycle_index).alias("weight"),
    )


def _with_target_sizes(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add ``target``, a word count proportional to weight and capped at ``max_copies`` times the source size.

    Sources saturate in order of cap / weight. For each source, capping the preceding ones and splitting the remaining
    words among the rest gives a lower bound on the words per unit weight. The largest of these bounds is exact.
    """
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    capped = sources.withColumn(
        "cap", (F.col("source_size") * max_copies).cast("double")
    )
    weighted = capped.filter("weight > 0").selectExpr(
        "source_key", "cap", "weight", "cap / weight as fills_at"
    )
    cumulative = running_totals(
        weighted, [], ["fills_at", "source_key"], ["cap", "weight"]
    )
    lower_bound = F.try_divide(
        budget - F.expr("cap_through - cap"),
        F.expr("weight_total - weight_through + weight"),
    )
    words_per_weight = cumulative.agg(F.max(lower_bound)).first()[0] or 0.0
    return capped.withColumn(
        "target", F.least("cap", F.col("weight") * words_per_weight)
    )


def _build_sampling_plan(
    sized_docs: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Return each stratum's source size, source target, number of ``whole`` copies and sampling ``cutoff``."""
    expected_size = F.expr(
        "coalesce(try_divide(sum(pow(size, 2)), sum(size)), 1) as drawn_size"
    )
    strata = sized_docs.groupBy(STRATUM_COLUMNS).agg(
        F.count("*").alias("n"), F.sum("size").alias("words"), expected_size
    )
    # The collected list stays small: fewer than 256 bands cover all possible text lengths.
    bands = F.sort_array(
        F.collect_list(F.struct("band", "n", "words", "drawn_size")), asc=False
    )
    valid_weights = weights.select(_source_key("source"), "weight").filter(
        "weight > 0 and weight < double('inf')"
    )
    sources = materialise(
        strata.groupBy("source_key")
        .agg(F.sum("words").alias("source_size"), bands.alias("bands"))
        .join(
            valid_weights.groupBy("source_key").agg(
                F.expr("double(max(weight)) as weight")
            ),
            "source_key",
            "left",
        )
        .fillna({"weight": 0.0})
    )
    quotas = materialise(
        _with_target_sizes(sources, share, max_copies)
        .withColumn("rate", F.expr("coalesce(try_divide(target, source_size), 0)"))
        .withColumns(
            {"whole": F.floor("rate"), "fraction": F.col("rate") - F.floor("rate")}
        )
        .withColumn("quota", F.expr(QUOTAS_SQL))
        .selectExpr(
            "source_key",
            "source_size",
            "target",
            "whole",
            "inline(arrays_zip(bands, quota))",
        )
        .select(
            "source_key",
            "bands.band",
            "source_size",
            "target",
            "whole",
            "bands.words",
            "quota",
        )
    )
    candidates = lookup(
        sized_docs, quotas.filter("quota > 0 and words > 0"), STRATUM_COLUMNS, "inner"
    )
    rank_counts = candidates.groupBy(
        *STRATUM_COLUMNS, "quota", F.expr(f"{PARETO_RANK_SQL} as cutoff")
    ).agg(F.count("*").alias("n"))
    reaches_quota = "n_through - n < quota and quota <= n_through"
    cutoffs = running_totals(
        rank_counts, [*STRATUM_COLUMNS, "quota"], ["cutoff"], ["n"], reaches_quota
    )
    return materialise(
        quotas.join(cutoffs.select(*STRATUM_COLUMNS, "cutoff"), STRATUM_COLUMNS, "left")
    )


def allocate_copies(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Add ``size``, ``source_size`` and the source's ``target`` (all in words), and each row's ``copies`` in the mix.

    A budget of ``share`` times the total word count is split by each ``source``'s ``weight`` in ``weights``. Targets
    are capped at ``max_copies`` times the source size; the excess is redistributed to the other sources by weight.

    Null is treated as a regular source, and sources without a positive weight contribute nothing. Texts that are null
    or have no words get size 0 and no copies. Rows with the same id, source and text tie, and are selected or dropped
    together. The result is deterministic for the given rows and ``seed``, regardless of row order or partitioning.
    """
    aliased = AliasedFrame(docs)
    sized_docs = _with_sampling_columns(aliased, seed)
    plan = _build_sampling_plan(
        materialise(sized_docs.select(*STRATUM_COLUMNS, "size", "draw")),
        weights,
        share,
        max_copies,
    )
    copies = F.expr(
        f"int(if(size = 0, 0, whole + if({PARETO_RANK_SQL} <= cutoff, 1, 0)))"
    )
    allocated = lookup(sized_docs, plan, STRATUM_COLUMNS).withColumn("copies", copies)
    return aliased.restore(allocated, ["size", "source_size", "target", "copies"])


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Return each input row, unchanged, repeated the number of times assigned by :func:`allocate_copies`."""
    aliased = AliasedFrame(docs)
    input_docs = aliased.rows.withColumns(
        {name: F.col(aliased[name]) for name in ("doc_id", "source", "text")}
    )
    allocated = allocate_copies(input_docs, weights, share, max_copies, seed)
    return aliased.restore(
        allocated.select("*", F.explode(F.array_repeat(F.lit(0), "copies"))), []
    )
