"""Interleave sources to match target weights with Pfair scheduling, using only DataFrame functions.

Each source is shuffled and split into blocks. For a source with normalized weight *w*, block *j* (0-based) is
released at slot floor(j / w) and due before slot ceil((j + 1) / w). Each slot is assigned to the released
block with the earliest deadline. After any number of slots *t*, each source has therefore received more than
*wt* - 1 and fewer than *wt* + 1 blocks (Baruah et al., "Proportionate progress", 1996).

Weights are integers, so the schedule repeats with a period equal to their sum. At most one period is
computed, in independent segments, so there is no sequential pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from meterlab.frames import create_small_df
from meterlab.llm.corpus import get_partition_count
from meterlab.operators.joins import can_broadcast
from meterlab.operators.ranking import with_row_position
from meterlab.storage.scratch import materialize, temporary

MAX_PERIOD = 10_000
MIN_SEGMENT_SLOTS = 500
SLOTS_PER_TASK = 50_000
ROWS_PER_SLICE = 100_000
MIN_SLICES = 1_024

_SLICE_KEYS = ("lane", "member", "slice")
_RANDOM_ORDER_KEYS = ("draw", "row.source")

# The None key is the pool: null sources plus every source that is not listed by name.
Weights = Mapping[str | None, int]


class CappedWeights(dict[str | None, int]):
    """Weights based on row counts, with each source (named or pooled) capped at ``limit`` rows."""

    def __init__(self, weights: Weights, limit: int):
        super().__init__(weights)
        self.limit = limit


def compute_capped_weights(
    docs: DataFrame, cap_factor: float = 2.0, period: int = 2_000
) -> CappedWeights:
    """Weight each source by its row count, capped at ``cap_factor`` times the mean source size.

    Null counts as one source. It is pooled under None with the sources too small for one slot in ``period``,
    which bounds the result size for any number of sources. The pool's weight is the sum of its members' capped
    counts. Weights are row counts, so the proportions are not rounded.
    """
    with temporary(
        docs.groupBy(F.col("source").cast("string").alias("source")).count()
    ) as source_counts:
        total_rows, num_sources = source_counts.agg(
            F.sum("count"), F.count("*")
        ).first()
        if not num_sources:
            return CappedWeights({}, 0)
        limit = math.ceil(cap_factor * total_rows / num_sources)
        capped_count = F.least("count", F.lit(limit))
        capped_total = source_counts.agg(F.sum(capped_count)).first()[0]
        source_key = F.when(capped_count * period >= capped_total, F.col("source"))
        weights = dict(
            source_counts.groupBy(source_key).agg(F.sum(capped_count)).collect()
        )
    return CappedWeights(weights, limit)


def schedule_sources(
    docs: DataFrame, weights: Weights, block_rows: int = 8, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``weight``, ``block``, ``release``, ``deadline``, ``slot``,
    ``position`` and ``in_mix`` for every input row.

    ``weight`` is the source's normalized weight, and ``position`` is a unique sort key. The mix ends at the
    first slot whose source has run out of blocks, since the weights cannot be maintained past it. Excess rows
    from other sources keep their later slots, with ``in_mix`` false. A source's last block may be partial.
    With ``compute_capped_weights``, every row within the cap is included, even if its block is due after that end.

    Pooled sources share blocks and report the pool's weight and timing. With ``compute_capped_weights``, their
    rows fill those blocks in order of per-row deadline, and the cap applies to each source separately.

    Weights of sources with no documents are redistributed. Rows from a source with no weight get no block and
    are excluded from the mix. Null ids and duplicate rows are scheduled normally. Text and other columns are
    not read, and empty input produces an empty result.
    """
    lanes = _Lanes.of(docs, weights, seed)
    schedule = _Schedule.of(lanes, weights, block_rows)
    scheduled = schedule.place(lanes.numbered())
    return scheduled.select(
        "row.doc_id",
        "row.source",
        "weight",
        "block",
        "release",
        "deadline",
        "slot",
        "position",
        "in_mix",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 8,
    seed: int = 0,
    part_rows: int = 50_000,
) -> DataFrame:
    """Return the documents that ``schedule_sources`` includes in the mix, in order, with all columns unchanged.

    Each partition is a contiguous range of the schedule with at most roughly ``part_rows`` rows. Ranges of the
    random sort key ``draw`` are mapped to partitions using only ids and sources. If that mapping can be broadcast,
    text is shuffled once and excluded text is not shuffled at all. Rows with a duplicate id within a source go to
    the partition of the first occurrence.
    """
    lanes = _Lanes.of(docs, weights, seed)
    schedule = _Schedule.of(lanes, weights, block_rows)
    num_parts = get_partition_count(schedule.end * block_rows, part_rows)
    part_id = F.least(
        _int_divide(F.col("slot") * num_parts, max(schedule.end, 1)),
        F.lit(num_parts - 1),
    ).cast("int")
    min_part = (
        F.min(part_id).over(Window.partitionBy(*_SLICE_KEYS, "draw")).alias("part")
    )
    assignments = materialize(
        schedule.place(lanes.numbered())
        .filter("in_mix")
        .select(*_SLICE_KEYS, "draw", "index", "position", min_part)
    )
    # Group adjacent slices into bands, so a member has a few ranges per partition instead of one per slice.
    num_bands = get_partition_count(sum(lanes.sizes().values()), part_rows)
    band = _int_divide(F.col("slice") * num_bands, lanes.slices)
    band_keys = ["lane", "member", "band"]
    range_key = F.struct("slice", "draw")
    ranges = materialize(
        assignments.withColumn("band", band)
        .groupBy(*band_keys, "part")
        .agg(
            F.min(range_key).alias("low"),
            F.max(range_key).alias("high"),
            F.min("index").alias("before"),
        )
    )

    def repartition_by_part(df: DataFrame) -> DataFrame:
        # Use at least two partitions: Spark may reshuffle a single partition for a join, losing the order.
        return df.repartitionById(max(num_parts, 2), "part")

    partitioned = repartition_by_part(
        lanes.drawn("*")
        .withColumn("band", band)
        .join(F.broadcast(ranges) if can_broadcast(ranges) else ranges, band_keys)
        .filter(range_key.between(F.col("low"), F.col("high")))
    )
    range_window = Window.partitionBy("part", *band_keys).orderBy(
        "slice", *_RANDOM_ORDER_KEYS
    )
    indexed = partitioned.withColumn(
        "index", F.col("before") + F.row_number().over(range_window) - 1
    )
    if lanes.pool_limit is None and schedule.is_short:
        mixed = schedule.place(indexed.withColumnRenamed("index", "number")).filter(
            "in_mix"
        )
    else:
        # Both sides are co-partitioned, so this join does not shuffle the text.
        join_keys = ["part", "lane", "member", "index"]
        mixed = indexed.join(
            repartition_by_part(assignments.select(*join_keys, "position")).hint(
                "shuffle_hash"
            ),
            join_keys,
        )
    return mixed.sortWithinPartitions("position").select("row.*")


def schedule_period(
    spark: SparkSession, quotas: Sequence[int], num_slots: int | None = None
) -> DataFrame:
    """Schedule one period by earliest deadline first, returning the ``slot`` for each ``lane`` and ``turn``.

    Ties go to the lower lane. If ``num_slots`` is given, only that many leading slots are scheduled. Each segment
    starts with a warm-up of ``_max_lead_slots`` slots, from an estimated state that assumes the released blocks
    with the earliest deadlines have been scheduled. The estimate has the correct number of pending blocks, so once
    any misestimated blocks are due, the output exactly matches a single pass from slot 0.
    """
    period = sum(quotas)
    lane_quotas = F.lit(list(quotas))
    warmup_slots = _max_lead_slots(quotas)
    num_slots = min(num_slots or period, period)
    segment_slots = max(MIN_SEGMENT_SLOTS, warmup_slots)

    def make_block(turn: Column, lane: Column) -> Column:
        release, deadline = _scheduling_window(turn, lane_quotas[lane], period)
        return F.struct(
            deadline.alias("due"),
            lane.alias("lane"),
            turn.alias("turn"),
            release.alias("release"),
        )

    def advance_lanes(
        pending: Column, is_scheduled: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            pending,
            lambda x: F.when(
                is_scheduled(x), make_block(x["turn"] + 1, x["lane"])
            ).otherwise(x),
        )

    def schedule_slot(state: Column, slot: Column) -> Column:
        def update_state(selected: Column) -> Column:
            pending = advance_lanes(
                state["offers"], lambda x: x["lane"] == selected["lane"]
            )
            return F.struct(
                pending.alias("offers"),
                F.array_append(state["picks"], selected).alias("picks"),
            )

        # Wrap the selected block in a one-element array so it is evaluated once rather than once per lane.
        return F.transform(
            F.array(
                F.array_min(F.filter(state["offers"], lambda x: x["release"] <= slot))
            ),
            update_state,
        )[0]

    segment_start = F.col("id")
    warmup_start = F.greatest(F.col("id") - warmup_slots, F.lit(0))
    not_due = F.transform(
        lane_quotas,
        lambda quota, lane: make_block(
            _int_divide(_to_decimal(warmup_start) * quota, period), lane
        ),
    )
    spare_slots = warmup_start - F.aggregate(
        "offers", F.lit(0).cast("long"), lambda acc, x: acc + x["turn"]
    )
    early_blocks = F.slice(
        F.sort_array(F.filter("offers", lambda x: x["release"] < warmup_start)),
        1,
        spare_slots.cast("int"),
    )
    segments = spark.range(
        0, num_slots, segment_slots, get_partition_count(num_slots, SLOTS_PER_TASK)
    )
    estimates = segments.withColumn("offers", not_due).withColumn(
        "early", F.explode(F.array(early_blocks["lane"]))
    )

    blocks_type = "array<struct<due: long, lane: int, turn: long, release: long>>"
    initial_state = F.struct(
        advance_lanes(F.col("offers"), lambda x: F.array_contains("early", x["lane"])),
        F.array(),
    )
    slots = F.sequence(
        warmup_start, F.least(segment_start + segment_slots, F.lit(num_slots)) - 1
    )
    blocks = F.aggregate(
        slots,
        initial_state.cast(f"struct<offers: {blocks_type}, picks: {blocks_type}>"),
        schedule_slot,
    )["picks"]
    scheduled = estimates.select(
        "id", F.posexplode(blocks).alias("step", "pick")
    ).withColumn("slot", warmup_start + F.col("step"))
    return scheduled.filter(F.col("slot") >= segment_start).select(
        "pick.lane", "pick.turn", "slot"
    )


def _max_lead_slots(quotas: Sequence[int]) -> int:
    """Return an upper bound on how many slots before its deadline a block can be scheduled.

    The second-smallest quota sets the bound: until a period ends, at least two lanes are pending and the one
    with the earliest deadline is scheduled.
    """
    return math.ceil(sum(quotas) / max(sorted(quotas)[:2])) + 1


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal, since the product of two row counts can overflow a long."""
    return count.cast("decimal(19, 0)")


def _int_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _scheduling_window(
    block: Column, quota: Column, period: int
) -> tuple[Column, Column]:
    """Return the release time and deadline of a block."""
    start = _to_decimal(block) * period
    return _int_divide(start, quota), _int_divide(start + period + quota - 1, quota)


def _random_order_window() -> WindowSpec:
    return Window.partitionBy(*_SLICE_KEYS).orderBy(*_RANDOM_ORDER_KEYS)


@dataclass(frozen=True)
class _Lanes:
    """Rows in seeded random order within each *lane*: either one named source or the pool of all others.

    Rows are numbered within hash buckets (*slices*), offset by the sizes of the preceding buckets, so a skewed
    source is never sorted in a single task. When ``pool_limit`` is set, each pooled source is a separate *member*,
    shuffled independently and with its row count capped at that limit. Every other lane has a single member.
    """

    docs: DataFrame
    names: Sequence[str]
    slices: int
    seed: int
    pool_limit: int | None

    @classmethod
    def of(cls, docs: DataFrame, weights: Weights, seed: int) -> _Lanes:
        names = sorted(name for name in weights if name is not None)
        pool_limit = (
            weights.limit
            if isinstance(weights, CappedWeights) and weights.get(None)
            else None
        )
        return cls(
            docs,
            names,
            max(MIN_SLICES, math.ceil(docs.count() / ROWS_PER_SLICE)),
            seed,
            pool_limit,
        )

    def drawn(self, *columns: str) -> DataFrame:
        """Select ``columns`` as a ``row`` struct, with ``lane``, ``member``, ``slice`` and random sort key ``draw``."""
        source = F.col("source").cast("string")
        name_pos = F.array_position(
            F.lit(list(self.names)).cast("array<string>"), source
        )
        # The prefix distinguishes an empty source name from a null one in a key that is never null.
        member = F.when(
            (name_pos == 0) & F.lit(self.pool_limit is not None),
            F.concat(F.lit(":"), source),
        ).otherwise("")
        doc_hash = F.xxhash64(F.lit(self.seed), "doc_id")
        return self.docs.select(
            F.struct(*columns).alias("row"),
            F.when(name_pos > 0, name_pos - 1)
            .otherwise(len(self.names))
            .cast("int")
            .alias("lane"),
            member.alias("member"),
            F.pmod(doc_hash, F.lit(self.slices)).alias("slice"),
            doc_hash.alias("draw"),
        )

    @cached_property
    def offsets(self) -> DataFrame:
        """The row ``count``, starting offset (``before``) and total member ``size`` for each slice of a member."""
        member_window = Window.partitionBy("lane", "member")
        offset = F.sum("count").over(member_window.orderBy("slice")) - F.col("count")
        counts = self.drawn("doc_id").groupBy(*_SLICE_KEYS).count()
        return materialize(
            counts.withColumns(
                {"before": offset, "size": F.sum("count").over(member_window)}
            )
        )

    def sizes(self) -> dict[int, int]:
        return dict(self.offsets.groupBy("lane").sum("count").collect())

    def capped_sizes(self, limit: int) -> dict[int, int]:
        """Return the row count of each lane, with each member capped at ``limit``."""
        members = self.offsets.filter(F.col("before") == 0)
        return dict(
            members.groupBy("lane").agg(F.sum(F.least("size", F.lit(limit)))).collect()
        )

    def numbered(self) -> DataFrame:
        """Return ids and sources with 0-based row numbers within their member (``index``) and lane (``number``)."""
        index = F.col("before") + F.row_number().over(_random_order_window()) - 1
        indexed = (
            self.drawn("doc_id", "source")
            .join(self.offsets, list(_SLICE_KEYS))
            .withColumn("index", index)
        )
        numbered = indexed.withColumn("number", F.col("index"))
        if self.pool_limit is None:
            return numbered
        # Deadlines are fractions of the mix, so a member's excess rows sort after all rows within the limit.
        deadline = (F.col("index") + 1) / F.least("size", F.lit(self.pool_limit))
        is_pooled = F.col("lane") == len(self.names)
        pool = with_row_position(
            indexed.filter(is_pooled).withColumn("due", deadline),
            ["lane"],
            ["due", "draw", "member"],
        )
        return numbered.filter(~is_pooled).union(
            pool.withColumnRenamed("position", "number").select(numbered.columns)
        )


@dataclass(frozen=True)
class _Schedule:
    """Each lane's slots per period (``quotas``), the slot assignments (``turns``), and the slot where the mix ends.

    The first ``assured`` rows of each lane are included regardless of where the mix ends. The ``capped_pool``
    lane contributes only those rows.
    """

    quotas: Sequence[int]
    turns: DataFrame
    block_rows: int
    end: int
    assured: Sequence[int]
    capped_pool: int | None

    @classmethod
    def of(cls, lanes: _Lanes, weights: Weights, block_rows: int) -> _Schedule:
        if block_rows < 1 or any(
            not isinstance(weight, int) or weight < 0 for weight in weights.values()
        ):
            raise ValueError(
                "blocks need at least one row, and weights must be whole numbers from 0"
            )
        sizes = lanes.sizes()
        quotas = [
            weights.get(name, 0) if lane in sizes else 0
            for lane, name in enumerate([*lanes.names, None])
        ]
        if not any(quotas):
            # Give all the weight to an empty placeholder lane so that no documents are scheduled.
            quotas.append(1)
        divisor = math.gcd(*quotas)
        quotas = [quota // divisor for quota in quotas]
        period = sum(quotas)
        active_quotas = {lane: quota for lane, quota in enumerate(quotas) if quota}
        if sum(quota * MAX_PERIOD < period for quota in active_quotas.values()) > 1:
            raise ValueError(
                f"pool the sources with less than 1/{MAX_PERIOD} of the weight under None"
            )

        capped_sizes = (
            lanes.capped_sizes(weights.limit)
            if isinstance(weights, CappedWeights)
            else {}
        )
        min_rows = [
            capped_sizes.get(lane, 0) if quota else 0
            for lane, quota in enumerate(quotas)
        ]
        capped_pool = None if lanes.pool_limit is None else len(lanes.names)

        # Schedule enough slots to cover every block, plus the first missing block of each lane.
        num_slots = max(
            (sizes.get(lane, 0) // block_rows + 2) * period // quota + 1
            for lane, quota in active_quotas.items()
        )
        turns = schedule_period(
            lanes.docs.sparkSession, list(active_quotas.values()), num_slots
        )
        turns = materialize(
            turns.withColumn("lane", F.lit(list(active_quotas))[F.col("lane")])
        )
        usable_rows = {
            lane: min_rows[lane] if lane == capped_pool else sizes.get(lane, 0)
            for lane in active_quotas
        }
        missing = [
            (lane, math.ceil(num_rows / block_rows) * block_rows)
            for lane, num_rows in usable_rows.items()
        ]
        provisional = cls(quotas, turns, block_rows, 0, min_rows, capped_pool)
        first_missing = provisional.place(
            create_small_df(lanes.docs.sparkSession, missing, "lane int, number long")
        )
        return replace(provisional, end=first_missing.agg(F.min("slot")).first()[0])

    @property
    def is_short(self) -> bool:
        """Whether the period is short enough to always broadcast ``turns``, which has at most one row per slot."""
        return sum(self.quotas) <= MAX_PERIOD

    def place(self, numbered: DataFrame) -> DataFrame:
        """Add the schedule columns to rows with a ``lane`` and a ``number``. Short periods need no shuffle."""
        period = sum(self.quotas)
        quota = F.nullif(F.lit(list(self.quotas))[F.col("lane")], F.lit(0))
        block = F.when(quota.isNotNull(), _int_divide(F.col("number"), self.block_rows))
        release, deadline = _scheduling_window(block, quota, period)
        slot = _int_divide(block, quota) * period + F.col("slot")
        turns = F.broadcast(self.turns) if self.is_short else self.turns
        joined = numbered.withColumn("turn", block % quota).join(
            turns, ["lane", "turn"], "left"
        )
        is_before_end = (slot < self.end) & ~F.col("lane").eqNullSafe(self.capped_pool)
        in_mix = is_before_end | (
            F.col("number") < F.lit(list(self.assured))[F.col("lane")]
        )
        return joined.withColumns(
            {
                "weight": quota / period,
                "block": block,
                "release": release,
                "deadline": deadline,
                "slot": slot,
                "position": slot * self.block_rows + F.col("number") % self.block_rows,
                "in_mix": F.coalesce(in_mix, F.lit(False)),
            }
        )
