"""Mix sources to target weights by upsampling or downsampling whole documents.

A source's sampling rate (target / size) is the expected number of copies of each document, and is rarely an integer.
Rounding each document independently would add random error to the total. Pivotal sampling (Deville and Tillé, 1998)
instead pairs documents and randomly transfers mass between them until one has an integer copy count, preserving each
document's expected copies and the pair's total word count. The unresolved document from each small group moves up a
reduction tree, so a source of any size is distributed across many tasks. The document left at the root tends to be
long, so a few shorter ones are rounded the other way to offset its rounding error. Only Spark expressions are used.

Sizes are word counts; a null text has size 0. A null source is treated as a separate source. Rows with the same
`doc_id`, `source` and `text` are all counted and get the same number of copies. Random draws are hashes of those
three nullable columns, so results are deterministic across reruns and independent of partitioning.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tallystar.llm.columns import word_count
from tallystar.operators.joins import lookup_join
from tallystar.operators.ranking import with_position
from tallystar.sources.scratch import materialize

FAN_IN = 64
SIZE_CLASSES_PER_DOUBLING = 4
CHOICES_KEPT = 32


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return `source` and `weight`, assigning weights from `cycle` round-robin in code point order, nulls last."""
    indexed_sources = with_position(
        docs.select("source").distinct(), [], [asc_nulls_last("source")]
    )
    return indexed_sources.select(
        "source",
        lit(list(cycle))[(col("position") % len(cycle)).cast("int")].alias("weight"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int = 0
) -> DataFrame:
    """Replicate each row according to `plan_copies`, preserving all columns regardless of their names."""
    plan = plan_copies(docs, weights, share, max_copies, seed).filter("copies > 0")
    copy_counts = materialize(
        plan.select(_source_join_key(), "key", "copies").distinct()
    )
    keyed_docs = docs.select(
        _source_join_key(), _row_hash(seed), struct("*").alias("row")
    )
    sampled_docs = lookup_join(
        keyed_docs, copy_counts, ["pool", "key"], spread_by="key"
    )
    return sampled_docs.select("row", expr("explode(sequence(1, copies))")).select(
        "row.*"
    )


def plan_copies(
    docs: DataFrame, weights: DataFrame, share: float, max_copies: int, seed: int = 0
) -> DataFrame:
    """Return each row's `doc_id`, `source`, hash `key`, `size`, source-level `source_size` and `target`, and `copies`.

    A budget of `share` times the corpus size is allocated by `weights` (`source`, `weight`). Each target is capped at
    `max_copies` times its source's size, and the excess is redistributed by weight. Duplicate weight rows are summed,
    and a source without a positive weight gets no copies. A source's total deviates from its target by at most half
    of one document, including that document's duplicates; when lengths vary, the error is about the size of the
    shortest documents. A document with no words gets the floor of its sampling rate.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id", _source_join_key(), _row_hash(seed), word_count().alias("size")
        )
    )
    sources = _compute_source_targets(doc_sizes, weights, share, max_copies)
    doc_rates = lookup_join(doc_sizes, sources, ["pool"], spread_by="key")

    fractional_docs = doc_rates.filter("size > 0 AND rate > floor(rate)")
    units = fractional_docs.groupBy("pool", "key", "rate", "leaves").agg(
        F.sum("size").cast("double").alias("size")
    )
    units = units.selectExpr(
        "pool",
        "pmod(key, leaves) AS node",
        "struct(key, size, size * (rate - floor(rate)) AS mass) AS unit",
    )
    resolved_units = materialize(
        _run_pivotal_sampling(units, sources.agg(F.max("leaves")).first()[0] or 1)
    )
    extra_copies = materialize(
        _select_extra_copies(resolved_units).withColumn("extra", lit(1))
    )
    return lookup_join(
        doc_rates, extra_copies, ["pool", "key"], "left", spread_by="key"
    ).selectExpr(
        "doc_id",
        "pool.source",
        "key",
        "size",
        "source_size",
        "target",
        "int(floor(rate) + nvl(extra, 0)) AS copies",
    )


def _source_join_key() -> Column:
    """Wrap `source` in a struct to make a null-safe join key."""
    return struct("source").alias("pool")


def _row_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text").alias("key")


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute each source's size, target, expected copies per document (`rate`) and tree leaf count (`leaves`)."""
    num_leaves = ceil(count("*") / FAN_IN)
    totals = doc_sizes.groupBy("pool").agg(
        F.sum("size").alias("source_size"), num_leaves.alias("leaves")
    )
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        totals.join(positive_weights, "pool", "left").fillna({"weight": 0.0})
    )

    size = col("source_size")
    weight = col("weight")
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * words_per_weight >= max_copies * size
        remaining_expr = share * F.sum(size) - max_copies * F.sum(
            when(is_capped, size).otherwise(0)
        )
        num_capped, remaining_words, uncapped_weight = sources.agg(
            count_if(is_capped), remaining_expr, F.sum(when(~is_capped, weight))
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        words_per_weight = max(words_per_weight, remaining_words / uncapped_weight)
        prev_num_capped = num_capped

    target = least(weight * words_per_weight, (max_copies * size).cast("double"))
    return sources.withColumns(
        {"target": target, "rate": zeroifnull(try_divide(target, size))}
    ).drop("weight")


def _run_pivotal_sampling(units: DataFrame, num_leaves: int) -> DataFrame:
    """Run the tree reduction and return each unit's `pool`, `key`, `size` and `mass` (extra words allocated).

    The final mass is either zero or the unit's full size, except for one unit per pool.
    """
    num_levels = 1
    while FAN_IN ** (num_levels - 1) < num_leaves:
        num_levels += 1
    resolved_by_level = []
    for level in range(num_levels):
        groups = units.groupBy("pool", "node").agg(
            sort_array(collect_list("unit")).alias("units")
        )
        initial_state = struct(
            col("units")[0].alias("holder"), F.slice("units", 1, 0).alias("settled")
        )
        final_state = aggregate(
            F.slice("units", 2, F.size("units")),
            initial_state,
            partial(_pivotal_step, level),
        )
        node_results = groups.select("pool", "node", final_state.alias("outcome"))
        resolved_by_level.append(
            node_results.selectExpr("pool", "inline(outcome.settled)")
        )
        units = node_results.selectExpr(
            "pool", f"node div {FAN_IN} AS node", "outcome.holder AS unit"
        )
    return reduce(
        DataFrame.unionByName, resolved_by_level, units.select("pool", "unit.*")
    )


def _pivotal_step(level: int, state: Column, rival: Column) -> Column:
    """Give one of two units their combined mass, capped at its size, with probabilities that preserve expectations.

    Either the recipient reaches its full size or the donor reaches zero. That unit is resolved, and the other is
    carried forward.
    """
    current = state["holder"]
    total_mass = current["mass"] + rival["mass"]
    max_mass = least(current["size"], total_mass)
    min_mass = greatest(total_mass - rival["size"], lit(0.0))
    uniform_draw = shiftrightunsigned(xxhash64(lit(level), rival["key"]), 11) / 2.0**53
    current_is_recipient = (
        uniform_draw * (max_mass - min_mass) < current["mass"] - min_mass
    )

    def build_state(pending: Column, resolved: Column) -> Column:
        return struct(
            pending.alias("holder"),
            array_append(state["settled"], resolved).alias("settled"),
        )

    def transfer_mass(recipient: Column, donor: Column) -> Column:
        allocated = least(recipient["size"], total_mass)
        new_recipient = recipient.withField("mass", allocated)
        new_donor = donor.withField("mass", total_mass - allocated)
        return when(
            total_mass >= recipient["size"], build_state(new_donor, new_recipient)
        ).otherwise(build_state(new_recipient, new_donor))

    return when(current_is_recipient, transfer_mass(current, rival)).otherwise(
        transfer_mass(rival, current)
    )


def _select_extra_copies(resolved_units: DataFrame) -> DataFrame:
    """Return the `pool` and `key` of the units that get one extra copy.

    Rounding a pool's last unit leaves a residual word count (`owed`). Each size class contributes one rounded-up and
    one rounded-down unit whose rounding may be flipped, so a pool of any size has at most a few hundred of these
    `spares`. A beam search tries them longest first and selects the flips that come closest to the target.
    """
    rounded = resolved_units.withColumn("raised", expr("2 * mass >= size"))
    size_classes = rounded.groupBy(
        "pool", "raised", floor(SIZE_CLASSES_PER_DOUBLING * log2("size"))
    ).agg(
        expr("min_by(struct(size, key, raised), key) AS spare"),
        expr("sum(mass - if(raised, size, 0)) AS owed"),
    )
    flippable_units = sort_array(collect_list("spare"), asc=False).alias("spares")
    pools = size_classes.groupBy("pool").agg(
        flippable_units, F.sum("owed").alias("owed")
    )
    best_candidate = aggregate(
        "spares",
        array(_adjustment_candidate(col("owed"), array().cast("array<long>"))),
        _extend_adjustment_candidates,
    )[0]
    flipped = pools.select("pool", explode(best_candidate["turned"]).alias("key"))
    rounded_up_or_flipped = (
        rounded.filter("raised").select("pool", "key").union(flipped)
    )
    return (
        rounded_up_or_flipped.groupBy("pool", "key")
        .count()
        .filter("count = 1")
        .drop("count")
    )


def _adjustment_candidate(residual: Column, flipped_keys: Column) -> Column:
    """Build a candidate struct that sorts by absolute residual, then by number of flips."""
    return struct(
        F.abs(residual).alias("miss"),
        F.size(flipped_keys).alias("n"),
        residual.alias("owed"),
        flipped_keys.alias("turned"),
    )


def _extend_adjustment_candidates(choices: Column, spare: Column) -> Column:
    residual_delta = when(spare["raised"], spare["size"]).otherwise(-spare["size"])
    extended = transform(
        choices,
        lambda choice: _adjustment_candidate(
            choice["owed"] + residual_delta,
            array_append(choice["turned"], spare["key"]),
        ),
    )
    return F.slice(sort_array(concat(choices, extended)), 1, CHOICES_KEPT)
