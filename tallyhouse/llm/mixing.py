"""Mix sources to target weights using capped water-filling and seeded sampling.

Sources stay in DataFrames throughout, so there may be millions of them, and no source's documents
are ever sorted or collected in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.functions.columns import nested_literal, get_unused_column_name
from tallyhouse.llm.columns import WORD_PATTERN, text_or_empty
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.numbering import add_row_numbers
from tallyhouse.sources.scratch import ScratchSpace

# Width of each document's sampling key (the ``ticket`` column). Cutoffs are found digit by digit.
SAMPLING_KEY_BITS = 40
DIGIT_BITS = 10


def assign_round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by cycling ``pattern`` in code point order, null last."""
    sources = docs.select("source").distinct()
    ranked = add_row_numbers(
        sources, ["source"], "rank", ScratchSpace(docs.sparkSession), start=0
    )
    pattern_index = pmod("rank", lit(len(pattern))).cast("int")
    return ranked.select(
        "source",
        nested_literal(list(pattern), "array<double>")[pattern_index].alias("weight"),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count in the mix from its ``doc_id``, ``source`` and ``text``.

    A budget of ``share`` of all words is allocated to sources by ``weight``. Each source is capped
    at ``max_epochs`` times its word count, and the excess is redistributed among the others until
    all fit or all are capped. Every document is included once per full epoch of its source. For
    the remaining fraction, documents are sampled in a seeded random order, stopping within half a
    document of the target.

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` (size times copies),
    replacing existing columns with those names. The result does not depend on partitioning. Null
    text has size 0, and long text is not truncated. Null is treated as a regular source. A source
    without words or without a positive weight gets nothing, and duplicate weights are summed. Rows
    with the same id, or with a null id and the same text, are sampled together. Empty input
    returns no rows.
    """
    if share < 0 or max_epochs < 0:
        raise ValueError("share and max_epochs cannot be negative.")
    scratch = ScratchSpace(docs.sparkSession)
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    doc_hash = xxhash64(lit(seed), "doc_id", when(col("doc_id").isNull(), col("text")))
    sampling_key = shiftrightunsigned(doc_hash, 64 - SAMPLING_KEY_BITS)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct("source")

    doc_sizes = docs.select(
        source_key.alias("key"), sampling_key.alias("ticket"), word_count.alias("size")
    )
    doc_sizes = scratch.keep(doc_sizes, "sizes")
    positive_weights = weights.filter(col("weight") > 0).select(
        source_key.alias("key"), "weight"
    )
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights = positive_weights.groupBy("key").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = scratch.keep(
        sources.join(source_weights, "key", "left").fillna({"weight": 0.0}), "sources"
    )

    targets = sources.withColumn(
        "target", _water_fill_targets(sources, share, max_epochs)
    )
    epochs = zeroifnull(floor(try_divide("target", "source_size")))
    targets = targets.withColumn("epochs", epochs)
    remaining_words = (col("target") - col("epochs") * col("source_size")).alias(
        "wanted"
    )
    cutoffs = _find_sampling_cutoffs(
        doc_sizes, targets.select("key", remaining_words), scratch
    )

    key_col = get_unused_column_name(docs, "key")
    plan_col = get_unused_column_name(docs, "plan")
    plan_struct = struct(
        "source_size", "target", "epochs", zeroifnull("cutoff").alias("cutoff")
    )
    plans = (
        targets.join(cutoffs, "key", "left")
        .select("key", plan_struct)
        .toDF(key_col, plan_col)
    )
    docs_with_plan = lookup(
        docs.withColumn(key_col, source_key), scratch.keep(plans, "plans"), [key_col]
    )
    source_plan = col(plan_col)
    new_columns = {
        "size": word_count,
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": source_plan["epochs"]
        + (sampling_key < source_plan["cutoff"]).cast("long"),
    }
    sampled_words = col("size") * col("copies")
    return (
        docs_with_plan.withColumns(new_columns)
        .withColumn("taken", sampled_words)
        .drop(key_col, plan_col)
    )


def explode_copies(plan: DataFrame) -> DataFrame:
    """Explode :func:`plan_mix` output into one row per copy, with a 1-based ``repetition``."""
    sampled = plan.filter(col("copies") > 0)
    return sampled.withColumn("repetition", explode(sequence(lit(1), "copies")))


def _water_fill_targets(sources: DataFrame, share: float, max_epochs: float) -> Column:
    """Compute source targets, raising the words per unit weight until no new source is capped."""
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    def sum_if(value: Column, condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, value)))

    level = 0.0
    while True:
        is_capped = cap <= weight * level
        budget_expr = share * zeroifnull(F.sum("source_size")) - sum_if(cap, is_capped)
        remaining_budget, uncapped_weight = sources.agg(
            budget_expr, sum_if(weight, ~is_capped)
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return least(cap, weight * level)
        level = remaining_budget / uncapped_weight


def _find_sampling_cutoffs(
    doc_sizes: DataFrame, quotas: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Per source ``key``, find the exclusive ``cutoff`` that samples closest to ``wanted`` words.

    Uses radix selection: each step sums word counts by the next digit of the sampling key, then
    descends into the digit where the running total reaches the quota. This bounds the number of
    rows per source in a window partition.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("longer")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_words = col("wanted") - zeroifnull(F.sum("words").over(preceding_window))
    candidates = doc_sizes
    boundary = quotas.withColumn("prefix", lit(0).cast("long"))
    for shift in range(SAMPLING_KEY_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        buckets = candidates.groupBy("key", shiftright("ticket", shift).alias("longer"))
        totals = buckets.agg(F.sum("size").alias("words"))
        boundary = scratch.keep(
            totals.withColumn("prefix", shiftright("longer", DIGIT_BITS))
            .join(boundary.select("key", "prefix", "wanted"), ["key", "prefix"])
            .select(
                "key",
                col("longer").alias("prefix"),
                "words",
                remaining_words.alias("wanted"),
            )
            .filter((col("wanted") > 0) & (col("wanted") <= col("words"))),
            "edge",
        )
        prefixed = doc_sizes.withColumn("prefix", shiftright("ticket", shift))
        candidates = prefixed.join(boundary, ["key", "prefix"], "left_semi")
    include_boundary = 2 * col("wanted") >= col("words")
    return boundary.select(
        "key", (col("prefix") + include_boundary.cast("long")).alias("cutoff")
    )
