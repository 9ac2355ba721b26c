"""Operators over time-ordered rows per key.

A window partitioned only by key would send that key's entire history to one task. A
:class:`Timeline` splits each history into slices, processes them in parallel and reconciles the
slice boundaries so that results are exact.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from spokewind.functions.times import previous_microsecond, minutes, period_number
from spokewind.operators.joins import lookup_join, measure, broadcast_if_small
from spokewind.operators.ranking import first_per, last_per
from spokewind.operators.skew import shuffle_partitions, estimate_skew
from spokewind.sources.scratch import materialize

# As-of joins bucket states by period, or by minute if a period's state count exceeds the threshold.
STATE_PERIOD_MINUTES = 180
DENSE_STATE_THRESHOLD = 8

_BACK, _AHEAD = -1, 1


@dataclass(frozen=True)
class Timeline:
    """Rows with a ``timestamp``, ordered per key. Use :func:`timeline` for arbitrary input.

    ``order`` lists the timestamp followed by any tie-breakers. Rows with the same key and
    ``order`` values are duplicates and are counted once.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    by_day: bool

    @classmethod
    def of_days(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Timeline":
        """Slice by day without a skew check. Use when the row count per key and day is bounded."""
        return cls(
            df.withColumn("_slice", _day_number(F.col("timestamp"))), keys, order, True
        )

    def with_previous(self, within_minutes: int, *columns: str) -> DataFrame:
        """Add a ``previous`` struct with the order columns and ``columns`` of the key's prior row.

        The struct is null if there is no such row within ``within_minutes``.
        """
        return self._with_adjacent("previous", _BACK, within_minutes, columns)

    def with_next(self, within_minutes: int, *columns: str) -> DataFrame:
        """Add a ``next`` struct with the order columns and ``columns`` of the key's next row.

        The struct is null if there is no such row within ``within_minutes``.
        """
        return self._with_adjacent("next", _AHEAD, within_minutes, columns)

    def outline(self, column: str) -> DataFrame:
        """Return rows where ``column`` changes, plus each slice's boundary rows (``at_edge``).

        Slices are further split by date. ``previous`` holds the order columns and ``column`` of the
        prior row in the slice. It is null for a slice's first row, whose predecessor is the key's
        preceding ``at_edge`` row.
        """
        date = F.col("timestamp").cast("date")
        previous = F.col("previous")
        window = Window.partitionBy(*self._slice_keys, "_date").orderBy(*self.order)
        return (
            self.rows.withColumn("_date", date)
            .withColumn("previous", F.lag(F.struct(*self.order, column)).over(window))
            .filter(~self._is_copy_of(previous))
            .withColumn(
                "at_edge", previous.isNull() | F.lead("timestamp").over(window).isNull()
            )
            .filter(F.col("at_edge") | ~F.col(column).eqNullSafe(previous[column]))
            .drop("_slice", "_date")
        )

    def runs(
        self,
        value_cols: Sequence[str],
        max_gap_minutes: int | None = None,
        keep: Column | None = None,
    ) -> DataFrame:
        """Return one row per maximal run of a key's consecutive rows with equal ``value_cols``.

        A gap longer than ``max_gap_minutes`` also ends a run. Runs whose values fail ``keep`` are
        dropped, and ``run`` numbers the rest from 1 per key. Each run has ``first_time``,
        ``last_time``, ``row_count`` and ``next_time`` (the start of the next run, kept or not).
        """
        segments = materialize(self._pieces(value_cols, max_gap_minutes, keep))
        run_number = (F.col("_runs_before") + F.col("_kept_so_far")).cast("int")
        return (
            segments.filter(F.col("_kept") == 1)
            .join(self._seams(segments, value_cols, max_gap_minutes), self._slice_keys)
            .groupBy(*self.keys, run_number.alias("run"), *value_cols)
            .agg(
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.sum("row_count").alias("row_count"),
                F.max_by(F.coalesce("next_time", "_next_slice_time"), "_slice").alias(
                    "next_time"
                ),
            )
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, "_slice"]

    def _is_copy_of(self, other: Column) -> Column:
        return reduce(
            and_, (other[name].eqNullSafe(F.col(name)) for name in self.order)
        )

    def _with_adjacent(
        self, name: str, offset: int, within_minutes: int, columns: Sequence[str]
    ) -> DataFrame:
        time = F.col("timestamp")
        tolerance = minutes(within_minutes)
        adjacent = F.col(name)
        bound = time + tolerance if offset == _AHEAD else time - tolerance
        in_range = (
            adjacent.timestamp <= bound
            if offset == _AHEAD
            else adjacent.timestamp >= bound
        )
        window = Window.partitionBy(self._slice_keys).orderBy(*self.order)
        return (
            self._with_guests(offset, tolerance)
            .withColumn(
                name, F.lead(F.struct(*self.order, *columns), offset).over(window)
            )
            .filter(~F.col("_guest") & ~self._is_copy_of(adjacent))
            .withColumn(name, F.when(in_range, adjacent))
            .drop("_slice", "_guest")
        )

    def _with_guests(self, offset: int, tolerance: Column) -> DataFrame:
        """Replicate boundary rows, flagged ``_guest``, into slices that need them for lag/lead."""
        slice_id = F.col("_slice")
        time = F.col("timestamp")
        if self.by_day:
            farthest_day = _day_number(
                time - tolerance if offset == _AHEAD else time + tolerance
            )
            target_slices = F.posexplode(F.sequence(slice_id, farthest_day)).alias(
                "_away", "_slice"
            )
            replicated = self.rows.select(
                *self.rows.drop("_slice").columns, target_slices
            )
            return replicated.withColumn("_guest", F.col("_away") > 0).drop("_away")
        select_boundary = first_per if offset == _AHEAD else last_per
        boundary_rows = select_boundary(self.rows, self._slice_keys, self.order)
        target_slice = F.lag(slice_id, offset).over(
            Window.partitionBy(*self.keys).orderBy(slice_id)
        )
        replicas = boundary_rows.withColumns(
            {"_slice": target_slice, "_guest": F.lit(True)}
        )
        return self.rows.withColumn("_guest", F.lit(False)).unionByName(replicas)

    def _pieces(
        self,
        value_cols: Sequence[str],
        max_gap_minutes: int | None,
        keep: Column | None,
    ) -> DataFrame:
        """Return one row per segment, the part of a run that falls within a single slice."""
        row_window = Window.partitionBy(self._slice_keys).orderBy(*self.order)
        segment_window = Window.partitionBy(self._slice_keys).orderBy("_piece")
        time = F.col("timestamp")
        state = F.struct(*value_cols)
        continues = _continues_run(
            state,
            time,
            F.lag(state).over(row_window),
            F.lag(time).over(row_window),
            max_gap_minutes,
        )
        is_duplicate = self._is_copy_of(F.lag(F.struct(*self.order)).over(row_window))
        return (
            self.rows.withColumns(
                {"_opens": (~continues).cast("int"), "_counts": ~is_duplicate}
            )
            .withColumn("_piece", F.sum("_opens").over(_cumulative_window(row_window)))
            .groupBy(*self._slice_keys, "_piece", *value_cols)
            .agg(
                F.min(time).alias("first_time"),
                F.max(time).alias("last_time"),
                F.count_if("_counts").alias("row_count"),
            )
            .withColumn(
                "_kept", F.lit(1) if keep is None else F.when(keep, 1).otherwise(0)
            )
            .withColumn(
                "_kept_so_far", F.sum("_kept").over(_cumulative_window(segment_window))
            )
            .withColumn("next_time", F.lead("first_time").over(segment_window))
        )

    def _seams(
        self,
        segments: DataFrame,
        value_cols: Sequence[str],
        max_gap_minutes: int | None,
    ) -> DataFrame:
        """Return, per slice, the count of kept runs ending before it and the next slice's start."""
        state = F.struct(*value_cols)
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        previous_end = (F.lag(name).over(window) for name in ("_tail", "_to"))
        continues = _continues_run(
            F.col("_head"), F.col("_from"), *previous_end, max_gap_minutes
        )
        runs_started = F.sum(F.col("_pieces") - F.col("_continued")).over(
            _cumulative_window(window)
        )
        return (
            segments.groupBy(self._slice_keys)
            .agg(
                F.min_by(state, "_piece").alias("_head"),
                F.min_by("_kept", "_piece").alias("_head_kept"),
                F.max_by(state, "_piece").alias("_tail"),
                F.min("first_time").alias("_from"),
                F.max("last_time").alias("_to"),
                F.sum("_kept").alias("_pieces"),
            )
            .withColumn("_continued", F.col("_head_kept") * continues.cast("int"))
            .select(
                *self._slice_keys,
                (runs_started - F.col("_pieces")).alias("_runs_before"),
                F.lead("_from").over(window).alias("_next_slice_time"),
            )
        )


def timeline(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    key_days: DataFrame | None = None,
) -> Timeline:
    """Build a timeline with the coarsest slices that the data's skew allows.

    By default a slice is one day, and a single shuffle both sorts and deduplicates the rows. If
    any key and day would overload a task, the input is deduplicated first, starting map-side. If
    it is still skewed, it is range-partitioned by key and order, which can split any group.

    ``key_days`` replaces ``df`` in the first skew check. Pass it when the key and day of each row
    (or of a superset of the rows) are cheaper to compute than ``df`` itself.
    """
    day = F.col("timestamp").cast("date").alias("_day")
    key_days = df.select(*keys, day) if key_days is None else key_days
    if estimate_skew(key_days, *key_days.columns).is_hot:
        df = materialize(df.distinct())
        if estimate_skew(df, *keys, day).is_hot:
            partitioned = df.repartitionByRange(shuffle_partitions(df), *keys, *order)
            sliced = materialize(
                partitioned.withColumn("_slice", F.spark_partition_id())
            )
            return Timeline(sliced, keys, order, by_day=False)
    return Timeline.of_days(df, keys, order)


def asof_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    state_time_col: str,
    within_minutes: int,
    event_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join each event to its key's latest state at or before it, within ``within_minutes``.

    ``states`` must have at most one row per key and second of ``timestamp``, which is returned as
    ``state_time_col``. Each state is exploded into the periods in which it is valid, and into
    minutes within dense periods. A single join therefore compares each event with only a few
    states, however many its key has.

    ``event_counts`` is an approximate ``count`` of events per key and ``timestamp``. Passing it
    avoids recomputing ``events`` to detect hot keys.
    """
    time = F.col("timestamp")
    valid_to = F.col("_until")
    value_cols = [name for name in states.columns if name not in (*keys, "timestamp")]
    expiry = F.coalesce(
        previous_microsecond(F.col("next.timestamp")), time + minutes(within_minutes)
    )
    valid_from = F.col("_state")[state_time_col]
    period = partial(period_number, period_minutes=STATE_PERIOD_MINUTES)
    lookup = measure(
        Timeline.of_days(states, keys, ["timestamp"])
        .with_next(within_minutes)
        .withColumns(
            {
                "_state": F.struct(time.alias(state_time_col), *value_cols),
                "_until": expiry,
            }
        )
        .select(*keys, "_state", "_until")
        .withColumn(
            "_period", F.explode(F.sequence(period(valid_from), period(valid_to)))
        )
    )
    period_keys = [*keys, "_period"]
    density = lookup.rows.groupBy(period_keys).agg(
        (F.count("*") > DENSE_STATE_THRESHOLD).alias("_crowded")
    )
    dense_periods = measure(density.filter("_crowded"))

    def add_minute_bucket(
        df: DataFrame, start_time: Column, end_time: Column
    ) -> DataFrame:
        if not dense_periods.row_count:
            return df
        period_start = F.col("_period") * STATE_PERIOD_MINUTES
        low, high = (
            period_number(bound, 1) - period_start for bound in (start_time, end_time)
        )
        offsets = F.sequence(
            F.greatest(low, F.lit(0)), F.least(high, F.lit(STATE_PERIOD_MINUTES - 1))
        )
        minute = F.explode(
            F.when(F.col("_crowded"), offsets).otherwise(F.array(F.lit(-1)))
        )
        flagged = df.join(broadcast_if_small(dense_periods), period_keys, "left")
        return flagged.withColumn("_minute", minute).drop("_crowded")

    def add_time_buckets(df: DataFrame) -> DataFrame:
        return add_minute_bucket(df.withColumn("_period", period(time)), time, time)

    join_keys = period_keys
    if dense_periods.row_count:
        join_keys = [*period_keys, "_minute"]
        lookup = measure(add_minute_bucket(lookup.rows, valid_from, valid_to))
    if event_counts is not None:
        event_counts = (
            add_time_buckets(event_counts)
            .groupBy(join_keys)
            .agg(F.sum("count").alias("count"))
        )
    is_valid = time.between(valid_from, valid_to)
    joined = lookup_join(
        add_time_buckets(events), lookup, join_keys, "left", is_valid, event_counts
    )
    return joined.select(*events.columns, "_state.*")


def _continues_run(
    state: Column,
    time: Column,
    prev_state: Column,
    prev_time: Column,
    max_gap_minutes: int | None,
) -> Column:
    same_state = state.eqNullSafe(prev_state)
    return (
        same_state
        if max_gap_minutes is None
        else same_state & (time <= prev_time + minutes(max_gap_minutes))
    )


def _day_number(time: Column) -> Column:
    return F.unix_date(time.cast("date"))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
