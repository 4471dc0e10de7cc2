"""Interleave sources so that every prefix of the mixture matches the target weights.

Uses Pfair scheduling (Baruah et al., "Proportionate Progress", 1996). Block j (zero-based) of a
source with weight w has release time floor(j / w) and deadline ceil((j + 1) / w). Each slot is
assigned to the released block with the earliest deadline. No deadline is ever missed, so after any
number of slots each source is less than one block from its target.

With integer shares the schedule is periodic, with a period equal to their sum. Only one period is
scheduled, and each document's position is computed from its rank within its source. Sources with
equal shares have the same release times and deadlines, and are scheduled together as a tier so
that no task has to hold all sources. Everything uses the DataFrame API, without a global sort.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    count,
    element_at,
    every,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import LongType, StringType

from orderstrata.operators.lookup import join_lookup, join_null_safe
from orderstrata.operators.running import RangePartitionedWindow
from orderstrata.schemas import record
from orderstrata.sources.tables import create_literal_df
from orderstrata.sources.workspace import materialise

# A turn assigns ``length`` slots from ``start`` to a tier that already has ``served`` slots.
_TURNS_SCHEMA = (
    "array<struct<share: long, sources: long, served: long, start: long, length: long>>"
)
_TURNS_PER_CHUNK = 256
# A share of this size has a rounding error of at most 5%.
_FINE_SHARE = 10


def fixed_shares(spark: SparkSession, shares: Mapping[str | None, int]) -> DataFrame:
    """Build a DataFrame of integer weights, such as ``{"web": 70, "books": 20, "code": 10}``."""
    if not all(isinstance(share, int) for share in shares.values()):
        raise ValueError("Shares must be whole numbers, such as percentages.")
    return create_literal_df(
        spark, list(shares.items()), record(source=StringType(), share=LongType())
    )


def temperature_shares(
    docs: DataFrame, exponent: float = 0.7, resolution: int = 1000
) -> DataFrame:
    """Compute target weights proportional to each source's document count raised to ``exponent``.

    An exponent below 1 flattens the distribution. Each ``share`` is an integer out of
    ``resolution``. The resolution is increased if needed so that the smallest source gets a share
    of at least ten, or its document count raised to ``exponent`` if that is less.
    """
    sizes = docs.groupBy("source").agg(F.pow(count("*"), exponent).alias("size"))
    min_share = greatest(least(F.min("size"), lit(_FINE_SHARE)), lit(1))
    scale = sizes.agg(
        greatest(resolution / F.sum("size"), min_share / F.min("size"))
    ).scalar()
    share = F.round(F.round(col("size") * scale, 6))
    return sizes.select("source", share.cast("long").alias("share"))


def build_pfair_schedule(shares: DataFrame) -> DataFrame:
    """Return the ``period`` and assigned ``slots`` for each ``source`` with a positive ``share``.

    A single task orders the tiers. Its cost scales with the sum of the distinct shares times their
    count, regardless of how many sources have each share.
    """
    totals = shares.groupBy("source").agg(F.sum("share").cast("long").alias("share"))
    tier_window = RangePartitionedWindow.of(
        totals.filter(col("share") > 0), ["source"], partition_by="share"
    )
    members = tier_window.running(sums={"member": lit(1)}).rows
    turns = (
        tier_window.rows.groupBy("share")
        .agg(count("*").alias("sources"))
        .agg(
            sort_array(collect_list(struct("share", "sources")), asc=False).alias(
                "tiers"
            ),
            F.sum("share").alias("blocks"),
            F.sum(col("share") * col("sources")).alias("period"),
        )
        .select("tiers", "period", explode(_chunk_start_states()).alias("state"))
        .repartition("state.now")
        .select("period", inline(_earliest_deadline_first(col("state"))["turns"]))
    )
    step = col("step")
    slots = (
        turns.repartition("start")
        .withColumn("step", explode(sequence(lit(0), col("length") - 1)))
        .withColumn("member", (col("served") + step) % col("sources") + 1)
        .groupBy("share", "member", "period")
        .agg(sort_array(collect_list(col("start") + step)).alias("slots"))
    )
    # The slots all derive from one row, so without the hint the planner would broadcast them.
    return members.join(slots.hint("merge"), ["share", "member"]).select(
        "source", "share", "period", "slots"
    )


def mix_sources(
    docs: DataFrame,
    shares: DataFrame,
    block_size: int = 1,
    length: int | None = None,
    max_epochs: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign documents to positions in a weighted mixture of their sources.

    Each source is read in pseudo-random order by a hash of ``doc_id`` and restarts when exhausted,
    so every position is filled. A null source is treated as a regular source. Sources without
    documents or a positive share are excluded. Text is ignored, so null, empty and long texts get
    no special handling. Null ids, ties and duplicate rows each get distinct positions. Deadline
    ties are broken by larger share, then by source name. Empty input returns an empty result.

    Args:
        shares: An integer ``share`` for each ``source``. Its weight is its fraction of the total.
        block_size: Number of consecutive documents taken from a source.
        length: Number of positions to fill. Defaults to the minimum that includes every document.
        max_epochs: Maximum number of passes over a source, unlimited by default. A source that
            would exceed the limit is downweighted, and the others are scaled up proportionally.
            The mixture then spans one full period, which takes longer to schedule.

    Returns:
        One row of ``docs`` per zero-based ``position``, with its ``epoch``, its source's
        ``target_weight``, and its block's ``slot``, ``release`` and ``deadline``. These replace
        any existing columns with the same names.

    Raises:
        ValueError: If no weights can fill the mixture with whole blocks within ``max_epochs``.
    """
    if block_size < 1 or (max_epochs is not None and max_epochs < 1):
        raise ValueError("block_size and max_epochs must be at least 1.")
    keyed_docs = _add_random_sort_key(docs, seed)
    bucket_counts = materialise(
        keyed_docs.groupBy("source", "bucket").count(), "source-buckets"
    )
    plan = _build_mixture_plan(bucket_counts, shares, block_size, length, max_epochs)

    index = col("epoch") * col("documents") + col("rank")
    block = _int_div(index, lit(block_size))
    share = col("share")
    period = col("period")
    placement_cols = {
        "position": _mixture_position(index, block_size),
        "epoch": col("epoch"),
        "target_weight": share / period,
        "slot": _slot(block),
        "release": _release_time(block, share),
        "deadline": _deadline(block, share),
    }
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in placement_cols
    ]
    return (
        join_lookup(_rank_within_source(keyed_docs, bucket_counts), plan, ["source"])
        .withColumn("epoch", explode(sequence(lit(0), col("last_epoch"))))
        .filter(placement_cols["position"] < col("length"))
        .select(
            *(col("row")[name].alias(name) for name in passthrough_cols),
            *(value.alias(name) for name, value in placement_cols.items()),
        )
    )


def _chunk_start_states() -> Column:
    """Return the initial scheduler state of each chunk of turns, so no row has to hold all turns.

    The number of turns is at most twice the tiers' total ``blocks``.
    """
    empty_turns = array().cast(_TURNS_SCHEMA)
    initial_state = struct(
        lit(0).cast("long").alias("now"),
        transform("tiers", lambda _: lit(0).cast("long")).alias("served"),
        empty_turns.alias("turns"),
    )

    def append_next_state(states: Column, _: Column) -> Column:
        last_state = element_at(states, -1)
        next_state = _evaluate_once(
            _earliest_deadline_first(last_state),
            lambda state: state.withField("turns", empty_turns),
        )
        extended_states = concat(states, array(next_state))
        return when(last_state["now"] < col("period"), extended_states).otherwise(
            states
        )

    chunk_indices = sequence(lit(0), _int_div(2 * col("blocks"), lit(_TURNS_PER_CHUNK)))
    return aggregate(chunk_indices, array(initial_state), append_next_state)


def _earliest_deadline_first(initial_state: Column) -> Column:
    """Schedule one chunk of ``turns`` from ``initial_state`` and return the resulting state.

    Sources within a tier are served round-robin by name. A turn ends when all of them have been
    assigned their current block, or when another block is released.
    """

    def advance_state(state: Column, _: Column) -> Column:
        def apply_turn(turn: Column) -> Column:
            def update_served(tier: Column, served: Column) -> Column:
                return served + when(
                    tier["share"] == turn["share"], turn["length"]
                ).otherwise(0)

            return struct(
                (state["now"] + turn["length"]).alias("now"),
                zip_with("tiers", state["served"], update_served).alias("served"),
                array_append(state["turns"], turn).alias("turns"),
            )

        pending_blocks = zip_with("tiers", state["served"], _next_block)
        turn = _evaluate_once(
            pending_blocks, lambda blocks: _next_turn(blocks, state["now"])
        )
        return when(
            state["now"] < col("period"), _evaluate_once(turn, apply_turn)
        ).otherwise(state)

    return aggregate(
        sequence(lit(1), lit(_TURNS_PER_CHUNK)), initial_state, advance_state
    )


def _next_block(tier: Column, served: Column) -> Column:
    """Return a tier's pending block as a struct that sorts by deadline, then by larger share."""
    block = _int_div(served, tier["sources"])
    share = tier["share"]
    return struct(
        _deadline(block, share).alias("deadline"),
        (-share).alias("tie_break"),
        _release_time(block, share).alias("release"),
        tier.alias("tier"),
        served.alias("served"),
    )


def _next_turn(blocks: Column, now: Column) -> Column:
    """Return the turn for the earliest-deadline block among the ``blocks`` released by ``now``."""
    next_release = array_min(F.filter(blocks["release"], lambda release: release > now))

    def build_turn(block: Column) -> Column:
        num_sources = block["tier"]["sources"]
        served = block["served"]
        return struct(
            block["tier"]["share"].alias("share"),
            num_sources.alias("sources"),
            served.alias("served"),
            now.alias("start"),
            least(num_sources - served % num_sources, next_release - now).alias(
                "length"
            ),
        )

    released_blocks = F.filter(blocks, lambda block: block["release"] <= now)
    return _evaluate_once(array_min(released_blocks), build_turn)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark recomputing ``value`` at each reference in a lambda."""
    return transform(array(value), func)[0]


def _add_random_sort_key(docs: DataFrame, seed: int) -> DataFrame:
    """Add a random sort key, ``draw``. Its leading bits form a ``bucket`` to reduce source skew."""
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_key = xxhash64(lit(seed), "doc_id")
    bucket = shiftright(sort_key, 64 - (4 * num_partitions).bit_length())
    return docs.select(
        struct("*").alias("row"),
        "source",
        sort_key.alias("draw"),
        bucket.alias("bucket"),
    )


def _rank_within_source(keyed_docs: DataFrame, bucket_counts: DataFrame) -> DataFrame:
    """Compute each row's ``rank`` in its source from its bucket offset and in-bucket row number."""
    running_count = F.sum("count").over(Window.partitionBy("source").orderBy("bucket"))
    offsets = bucket_counts.select(
        "source", "bucket", (running_count - col("count")).alias("offset")
    )
    tie_break = xxhash64(col("row").cast("string"))
    row_number = F.row_number().over(
        Window.partitionBy("source", "bucket").orderBy("draw", tie_break)
    )
    return join_lookup(
        keyed_docs.withColumn("place", row_number), offsets, ["source", "bucket"]
    ).select("row", "source", (col("offset") + col("place") - 1).alias("rank"))


def _build_mixture_plan(
    bucket_counts: DataFrame,
    shares: DataFrame,
    block_size: int,
    length: int | None,
    max_epochs: int | None,
) -> DataFrame:
    """Return one row per source with its schedule, ``documents``, ``last_epoch`` and ``length``."""
    sizes = bucket_counts.groupBy("source").agg(F.sum("count").alias("documents"))
    totals = shares.groupBy("source").agg(F.sum("share").cast("long").alias("share"))
    sources = join_null_safe(
        sizes, totals.filter(col("share") > 0), ["source"], "inner"
    )
    end_position = _mixture_position(col("documents") - 1, block_size) + 1
    if max_epochs is not None:
        capped_sources = _cap_shares_by_epochs(
            materialise(sources, "sources"), block_size, length, max_epochs
        )
        if capped_sources is not None:
            sources = capped_sources
            end_position = col("period") * block_size
    plan = join_lookup(sizes, build_pfair_schedule(sources), ["source"])
    default_length = plan.agg(F.max(end_position)).scalar()
    num_periods = _int_div(col("length"), col("period") * block_size) + 1
    last_epoch = _int_div(num_periods * col("share") * block_size - 1, col("documents"))
    return plan.withColumn(
        "length", default_length if length is None else lit(length)
    ).withColumn("last_epoch", last_epoch.cast("int"))


def _cap_shares_by_epochs(
    sources: DataFrame, block_size: int, length: int | None, max_epochs: int
) -> DataFrame | None:
    """Cap shares so that no source exceeds ``max_epochs``. Return None if no cap is needed.

    Each new share is the source's block count in the whole mixture: its original share times a
    common factor, ``num_periods``, capped at its available blocks.
    """
    share = col("share")
    block_size_col = lit(block_size)
    available_blocks = _int_div(col("documents") * max_epochs, block_size_col)
    period, capacity = sources.agg(F.sum(share), F.sum(available_blocks)).first()
    if period is None:
        return None
    if length is None:
        required_blocks = _int_div(col("documents") - 1, block_size_col) + 1
        last_deadline = F.max(_int_div(required_blocks * period - 1, share) + 1)
        num_slots, num_periods, is_feasible = sources.agg(
            last_deadline,
            F.max(required_blocks / share),
            every(required_blocks <= available_blocks),
        ).first()
    else:
        num_slots = -(-length // block_size)
        num_periods = num_slots / period
        is_feasible = num_slots <= capacity
    if not is_feasible:
        raise ValueError(
            f"Whole blocks cannot fill the mixture within {max_epochs} epochs."
        )
    if sources.filter(share * num_slots > available_blocks * period).isEmpty():
        return None
    # For a fixed length, redistribute the shortfall to uncapped sources until no more hit the cap.
    while length is not None:
        is_capped = available_blocks <= share * num_periods
        remaining_slots = num_slots - F.sum(
            when(is_capped, available_blocks).otherwise(0)
        )
        required_periods = sources.agg(
            remaining_slots / F.sum(when(~is_capped, share))
        ).first()[0]
        if required_periods is None or required_periods <= num_periods:
            break
        num_periods = required_periods
    return sources.withColumn(
        "share", least(ceil(F.round(share * num_periods, 6)), available_blocks)
    )


def _mixture_position(index: Column, block_size: int) -> Column:
    """Map a document's zero-based read ``index`` within its source to its mixture position."""
    return _slot(_int_div(index, lit(block_size))) * block_size + index % block_size


def _slot(block: Column) -> Column:
    share = col("share")
    return _int_div(block, share) * col("period") + get(
        "slots", (block % share).cast("int")
    )


def _release_time(block: Column, share: Column) -> Column:
    return _int_div(block * col("period"), share)


def _deadline(block: Column, share: Column) -> Column:
    return _int_div((block + 1) * col("period") - 1, share) + 1


def _int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
