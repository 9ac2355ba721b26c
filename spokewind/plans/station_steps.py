"""The station pipeline in seven numbered steps, from the JSON export to all tables and extracts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewind import defaults
from spokewind.sources import tables
from spokewind.sources.changes import fingerprint
from spokewind.sources.outputs import (
    PREVIEW_ROWS,
    VersionedOutput,
    write_report,
    version_name,
    write_and_count,
)
from spokewind.sources.scratch import resolve_output_folder
from spokewind.stations import counts, extracts, formatting, landing
from spokewind.threads import run_concurrently

DEFAULT_SUBSETS = ("between_dates", "contract")


class StepOutput(NamedTuple):
    """An output's name and row count, and whether the run ``produced`` it rather than reused it."""

    name: str
    row_count: int
    produced: bool


@dataclass(frozen=True)
class StationPipeline:
    """Pipeline steps that share one output folder. Each reads what upstream steps wrote there.

    Every output records its settings and its input version (``basis``), which is the export's
    fingerprint or the upstream output's version. It is reused as long as both are unchanged.
    """

    spark: SparkSession
    read_export: Callable[[], DataFrame]
    out_dir: str
    subsets: Sequence[str] = DEFAULT_SUBSETS
    contract: str = defaults.CONTRACT
    day: str = defaults.DAY
    after: str = defaults.WEEK_AFTER
    before: str = defaults.WEEK_BEFORE
    redoing: bool = False

    def __post_init__(self) -> None:
        for subset in self.subsets:
            self._condition(subset)

    def run(
        self, steps: Sequence[int], redo: Sequence[int] = ()
    ) -> dict[int, list[StepOutput]]:
        """Run each step as soon as its dependencies finish, forcing a rerun of those in ``redo``.

        Rerun requests are persisted first, so the next run completes them after an interruption.
        """
        if not steps or any(step not in STEPS for step in (*steps, *redo)):
            known = ", ".join(
                f"{number} ({step.title})" for number, step in STEPS.items()
            )
            raise ValueError(f"cannot run steps {[*steps, *redo]}; known: {known}")
        requested = {*steps, *redo}
        redo_state = VersionedOutput(self.spark, f"{self.out_dir}/steps_to_redo")
        pending = {*redo, *(redo_state.notes() or {"steps": ()})["steps"]}
        if redo:
            redo_state.finish(redo_state.begin(), steps=sorted(pending))

        def run_from(number: int) -> dict[int, list[StepOutput]]:
            pipeline = replace(self, redoing=number in pending)
            outputs = (
                {number: STEPS[number].run(pipeline)} if number in requested else {}
            )
            downstream = (
                partial(run_from, n)
                for n, step in STEPS.items()
                if step.needs == number
            )
            return reduce(or_, run_concurrently(self.spark, *downstream), outputs)

        outputs = run_from(1)
        if pending & requested:
            redo_state.finish(redo_state.begin(), steps=sorted(pending - requested))
        return dict(sorted(outputs.items()))

    def land(self) -> list[StepOutput]:
        """Land the JSON export and quarantine its malformed lines."""
        lines = self.read_export()

        def write(folder: str) -> int:
            return landing.land(lines, f"{folder}/table", f"{folder}/quarantine")

        return [self._produce("landed", write, fingerprint(lines))]

    def format(self) -> list[StepOutput]:
        """Format the landed records."""
        landed, input_version = self._landed()
        return [
            self._produce(
                "formatted", partial(formatting.store_formatted, landed), input_version
            )
        ]

    def count(self) -> list[StepOutput]:
        """Export the nine count tables."""
        (formatted, input_version), rollups = self._formatted(), None
        names = {level: f"count_{level}" for level in counts.LEVELS}
        if not all(self._is_current(name, input_version) for name in names.values()):
            rollups = counts.rollup_counts(
                formatted.groupBy(*counts.FINEST_KEYS).count()
            )
        producers = (
            partial(
                self._produce,
                name,
                partial(counts.write_level, rollups, level),
                input_version,
            )
            for level, name in names.items()
        )
        return run_concurrently(self.spark, *producers)

    def preview(self) -> list[StepOutput]:
        """Write ten landed rows and report their schema."""
        landed, input_version = self._landed()

        def write(folder: str) -> int:
            row_count = write_and_count(landed.limit(PREVIEW_ROWS), folder)
            write_report(self.spark, folder, schema=landed.schema.simpleString())
            return row_count

        return [self._produce("preview", write, input_version)]

    def cut_subsets(self) -> list[StepOutput]:
        """Write the selected subsets: the contract as a table, date subsets as delimited text."""
        formatted, input_version = self._formatted()

        def write(subset: str, folder: str) -> int:
            writer = (
                extracts.store_subset
                if subset == "contract"
                else extracts.write_extract
            )
            return writer(formatted.filter(self._condition(subset)), folder)

        producers = (
            partial(
                self._produce,
                subset,
                partial(write, subset),
                input_version,
                self._values(subset),
            )
            for subset in dict.fromkeys(self.subsets)
        )
        return run_concurrently(self.spark, *producers)

    def cut_week(self) -> list[StepOutput]:
        """Export the week from the contract's stored subset."""
        contract_df, input_version = self._formatted("contract", [self.contract])
        write = partial(
            extracts.write_extract, contract_df.filter(self._condition("between_dates"))
        )
        return [
            self._produce(
                "contract_week", write, input_version, [self.after, self.before]
            )
        ]

    def locate(self) -> list[StepOutput]:
        """Export the station locations."""
        landed, input_version = self._landed()
        write = partial(extracts.write_extract, extracts.locations(landed))
        return [self._produce("locations", write, input_version)]

    def _values(self, subset: str) -> list[str]:
        values_by_subset = {"contract": [self.contract], "one_day": [self.day]}
        return values_by_subset.get(subset, [self.after, self.before])

    def _condition(self, subset: str) -> Column:
        return extracts.subset_condition(subset, self._values(subset))

    def _output(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.spark, f"{self.out_dir}/steps/{name}")

    def _is_current(
        self, name: str, input_version: str, settings: Sequence[str] = ()
    ) -> bool:
        metadata = self._output(name).notes() or {}
        is_unchanged = (metadata.get("basis"), metadata.get("settings")) == (
            input_version,
            list(settings),
        )
        return is_unchanged and not self.redoing

    def _produce(
        self,
        name: str,
        write: Callable[[str], int],
        input_version: str,
        settings: Sequence[str] = (),
    ) -> StepOutput:
        output = self._output(name)
        if produced := not self._is_current(name, input_version, settings):
            folder = output.begin()
            output.finish(
                folder, row_count=write(folder), basis=input_version, settings=settings
            )
        return StepOutput(name, output.notes()["row_count"], produced)

    def _folder(self, name: str, settings: Sequence[str] = ()) -> str:
        if (self._output(name).notes() or {}).get("settings") != list(settings):
            raise FileNotFoundError(
                f"no finished {name!r} in {self.out_dir}; run its step first"
            )
        return self._output(name).current()

    def _landed(self) -> tuple[DataFrame, str]:
        folder = self._folder("landed")
        return landing.read_landed(self.spark, f"{folder}/table"), version_name(folder)

    def _formatted(
        self, name: str = "formatted", settings: Sequence[str] = ()
    ) -> tuple[DataFrame, str]:
        folder = self._folder(name, settings)
        return formatting.read_formatted(self.spark, folder), version_name(folder)


class Step(NamedTuple):
    """A pipeline step's title, callable and upstream dependency (``needs``)."""

    title: str
    run: Callable[[StationPipeline], list[StepOutput]]
    needs: int | None


STEPS = {
    1: Step("land", StationPipeline.land, None),
    2: Step("format", StationPipeline.format, 1),
    3: Step("count", StationPipeline.count, 2),
    4: Step("preview", StationPipeline.preview, 1),
    5: Step("subsets", StationPipeline.cut_subsets, 2),
    6: Step("contract week", StationPipeline.cut_week, 5),
    7: Step("locations", StationPipeline.locate, 1),
}


def summarize_outputs(
    spark: SparkSession, outputs: dict[int, list[StepOutput]]
) -> DataFrame:
    """Return one summary row for each output of a run."""
    rows = [
        F.struct(*map(F.lit, (step, *output)))
        for step, step_outputs in outputs.items()
        for output in step_outputs
    ]
    fields = "step: int, output: string, row_count: bigint, produced: boolean"
    typed_rows = F.array(*(row.cast(f"struct<{fields}>") for row in rows))
    return spark.range(1, numPartitions=1).select(F.inline(typed_rows))


def station_steps_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: Sequence[int] = tuple(STEPS),
    subsets: Sequence[str] = DEFAULT_SUBSETS,
    contract: str = defaults.CONTRACT,
    day: str = defaults.DAY,
    after: str = defaults.WEEK_AFTER,
    before: str = defaults.WEEK_BEFORE,
    redo: Sequence[int] = (),
) -> DataFrame:
    """Run all or selected station pipeline steps and return the row count of every output.

    The steps are 1 land, 2 format, 3 count, 4 preview, 5 subsets, 6 contract week and 7 locations.
    Outputs are written under ``steps``. Rerunning with the same ``out_dir`` rebuilds outputs that
    are incomplete, whose input or settings have changed, or whose step is listed in ``redo``.
    """
    read_export = partial(tables.station_dump_lines, spark, data_dir)
    out_dir = resolve_output_folder(spark, out_dir)
    pipeline = StationPipeline(
        spark, read_export, out_dir, subsets, contract, day, after, before
    )
    return summarize_outputs(spark, pipeline.run(steps, redo)).drop("produced")
