"""Resample the sources of a corpus to target weights, with a cap on epochs per source.

A word budget is allocated by weight. A source that would exceed ``max_epochs`` is capped, and the
excess is redistributed to the other sources until none exceeds the cap. Each source is then sampled
as full epochs plus one partial epoch, which takes its documents in a seeded random order.

A document's copy count needs only its source's number of full epochs and the partial epoch's cutoff.
The texts are therefore never sorted, and each source's cumulative size is computed per hash range.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    create_map,
    explode,
    expr,
    isnull,
    least,
    lit,
    regexp_count,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from tallymill.functions.columns import array_literal
from tallymill.llm.batches import sanitize_text
from tallymill.llm.workspace import workspace
from tallymill.operators.joins import lookup_join
from tallymill.operators.ranking import global_rank
from tallymill.scratch import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]

# Each source's documents are bucketed into 2**_SLICE_BITS hash ranges (slices).
_SLICE_BITS = 12
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name. The key None matches the null source."""
    map_args = (
        lit(x)
        for name, w in weights.items()
        if name is not None
        for x in (name, float(w))
    )
    mapped_weight = try_element_at(
        create_map(*map_args).cast("MAP<STRING, DOUBLE>"), col("source")
    )
    weight = when(isnull("source"), weights.get(None, default)).otherwise(mapped_weight)
    return lambda sources: sources.withColumn(
        "weight", coalesce(weight, lit(float(default)))
    )


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that cycles ``pattern`` over the sources in code point order, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = array_literal(list(pattern), "DOUBLE")[
            (col("rank") - 1) % len(pattern)
        ]
        ranked = global_rank(sources, asc_nulls_last("source"))
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def assign_copies(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Annotate each row of ``docs(doc_id, text, source)`` with its number of copies in the mix.

    The mix has ``budget`` times the corpus word count, or less if every weighted source is capped.
    Each source's word count is within half a document of its target. Rows with the same id and text
    count as one document for this bound and get the same number of copies.

    Adds or replaces ``size`` (word count, 0 for a null text), ``source_size``, ``target`` and
    ``copies``; other columns pass through. Null is treated as a regular source, and a source with
    no words or zero weight gets no copies.
    """
    planned_docs = _with_sampling_plan(docs, weighting, budget, max_epochs, seed)
    row = col("row").withField("size", _size("row.text"))
    for name in ("source_size", "target", "copies"):
        row = row.withField(name, col(name))
    return planned_docs.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by the copy count that ``assign_copies`` gives it."""
    planned_docs = _with_sampling_plan(docs, weighting, budget, max_epochs, seed)
    return planned_docs.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def allocate_capped_targets(
    sources: DataFrame, budget: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` word count to a materialized ``(source_size, weight)`` table."""
    if not (budget >= 0 and max_epochs > 0):
        raise ValueError(
            "the budget must not be negative, and max_epochs must be above 0"
        )
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    words_per_weight, n_clamped = 0.0, None
    while True:
        is_clamped = weight * words_per_weight > cap
        totals = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            (F.sum("source_size") * budget - F.sum(cap * is_clamped.cast("int"))).alias(
                "rest"
            ),
            F.sum(when(~is_clamped, weight)).alias("open_weight"),
            expr(
                "count_if((weight >= 0 AND weight < double('inf')) IS NOT TRUE) AS n_invalid"
            ),
        ).first()
        if totals.n_invalid:
            raise ValueError("every source needs a finite weight that is not negative")
        if totals.n_clamped == n_clamped or not totals.open_weight:
            return sources.withColumn("target", least(weight * words_per_weight, cap))
        words_per_weight = max(totals.rest / totals.open_weight, words_per_weight)
        n_clamped = totals.n_clamped


def _size(text_col: str) -> Column:
    return regexp_count(sanitize_text(text_col), lit(_WORD_PATTERN)).cast("bigint")


def _with_sampling_plan(
    docs: DataFrame, weighting: Weighting, budget: float, max_epochs: float, seed: int
) -> DataFrame:
    """Return ``(row, source_size, target, copies)``, where ``row`` is a struct of all input columns."""
    # Wrap the source in a struct to make the join key null-safe.
    keys = struct("source").alias("key"), xxhash64(lit(seed), "doc_id", "text").alias(
        "draw"
    )
    with workspace(docs.sparkSession) as scope:
        doc_sizes = materialize(
            docs.select(*keys, _size("text").alias("size")), "sizes"
        )
        sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        sources = materialize(weighting(sources.select("*", "key.source")), "sources")
        plan = scope.keep(
            _plan_epochs(
                doc_sizes, allocate_capped_targets(sources, budget, max_epochs)
            ),
            "passes",
        )
    planned_docs = lookup_join(
        docs.select(*keys, struct("*").alias("row")), plan, "key"
    )
    return planned_docs.withColumn(
        "copies", expr("int(passes + IF(draw <= last_draw, 1, 0))")
    )


def _plan_epochs(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each source's full epochs (``passes``) and partial-epoch cutoff (``last_draw``), if any."""
    sources = sources.withColumn(
        "passes", expr("nvl(floor(try_divide(target, source_size)), 0)")
    )
    remainders = sources.selectExpr("key", "target - passes * source_size AS wanted")
    doc_sizes = doc_sizes.withColumn("slice", shiftright("draw", 64 - _SLICE_BITS))

    cutoff_slices = _find_cumulative_cutoff(doc_sizes, remainders, "slice").select(
        "key", "slice", "wanted"
    )
    cutoff_slices = materialize(cutoff_slices, "last-slices")
    boundary_docs = lookup_join(
        doc_sizes, cutoff_slices.drop("wanted"), ["key", "slice"], "semi"
    )
    cutoff_docs = _find_cumulative_cutoff(
        boundary_docs, cutoff_slices.drop("slice"), "draw"
    )
    cutoffs = cutoff_docs.selectExpr(
        "key", "IF(2 * wanted >= size, draw, try_add(draw, -1)) AS last_draw"
    )
    return sources.join(cutoffs, "key", "left").drop("source", "weight")


def _find_cumulative_cutoff(
    doc_sizes: DataFrame, wanted: DataFrame, order_col: str
) -> DataFrame:
    """Find the ``order_col`` value at which each source's cumulative word count reaches ``wanted``.

    The returned ``wanted`` column is the number of words still needed from rows with that value.
    """
    cumulative_window = Window.partitionBy("key").orderBy(order_col)
    totals = doc_sizes.groupBy("key", order_col).agg(F.sum("size").alias("size"))
    totals = totals.withColumn(
        "before", F.sum("size").over(cumulative_window) - col("size")
    )
    remaining = totals.join(wanted, "key").withColumn(
        "wanted", col("wanted") - col("before")
    )
    return remaining.filter("wanted > 0 AND wanted <= size")
