"""Define and evaluate data quality checks, and enforce the quality gate before publishing."""

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from airledger.session import run_concurrently, create_small_dataframe

log = logging.getLogger(__name__)

ERROR = "error"
WARN = "warn"

Tables = Mapping[str, DataFrame]


class AggregateProbe(NamedTuple):
    """A SQL aggregate over one table. All aggregate probes on a table are computed in a single scan."""

    table: str
    aggregate: str


# The metric a check evaluates: an aggregate, or any query over the tables that returns a single number.
Probe = AggregateProbe | Callable[[Tables], DataFrame]


@dataclass(frozen=True)
class Check:
    """A check that passes if its probe returns zero (nonzero with ``expect_zero=False``). Null is treated as zero."""

    name: str
    probe: Probe
    severity: str = ERROR
    note: str = ""
    expect_zero: bool = True

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARN):
            raise ValueError(
                f"severity must be {ERROR!r} or {WARN!r}, not {self.severity!r}"
            )


class Result(NamedTuple):
    check_no: int
    name: str
    passed: bool
    value: int
    severity: str
    note: str


@dataclass(frozen=True)
class Report:
    results: tuple[Result, ...]

    def failed(self, severity: str) -> list[Result]:
        return [
            result
            for result in self.results
            if not result.passed and result.severity == severity
        ]

    @property
    def ok(self) -> bool:
        """Whether all error-level checks passed. Warnings never block publishing."""
        return not self.failed(ERROR)

    def enforce(self) -> None:
        if not self.ok:
            raise QualityGateError(self)

    def to_table(self, spark: SparkSession) -> DataFrame:
        schema = "check_no bigint, name string, passed boolean, value bigint, severity string, note string"
        return create_small_dataframe(spark, self.results, schema)


class QualityGateError(Exception):
    """Raised when error-level checks fail. The message lists their names and notes; ``report`` holds all results."""

    def __init__(self, report: Report) -> None:
        failures = (
            f"{result.name} (value {result.value}) {result.note or ''}".rstrip()
            for result in report.failed(ERROR)
        )
        super().__init__(
            f"publishing is blocked by failed checks: {' | '.join(failures)}"
        )
        self.report = report


def evaluate(tables: Tables, checks: Sequence[Check]) -> Report:
    """Run all checks and return a report, without stopping at the first failure."""
    aggregates: dict[str, dict[int, str]] = defaultdict(dict)
    queries = {}
    for check_no, check in enumerate(checks, 1):
        if isinstance(check.probe, AggregateProbe):
            aggregates[check.probe.table][check_no] = check.probe.aggregate
        else:
            queries[check_no] = check.probe

    def scan_table(table: str) -> dict[int, float | None]:
        return dict(
            zip(
                aggregates[table],
                tables[table].selectExpr(*aggregates[table].values()).first(),
            )
        )

    def run_query(check_no: int) -> dict[int, float | None]:
        row = queries[check_no](tables).first()
        return {check_no: row and row[0]}

    spark = next(iter(tables.values())).sparkSession
    jobs = [
        *(partial(run_query, check_no) for check_no in queries),
        *(partial(scan_table, table) for table in aggregates),
    ]
    values = {
        check_no: value or 0
        for metrics in run_concurrently(spark, jobs)
        for check_no, value in metrics.items()
    }

    results = []
    for check_no, check in enumerate(checks, 1):
        passed = (values[check_no] == 0) == check.expect_zero
        log.log(
            logging.INFO if passed else logging.WARNING,
            "%s: %s",
            "pass" if passed else check.severity,
            check.name,
        )
        results.append(
            Result(
                check_no,
                check.name,
                passed,
                int(values[check_no]),
                check.severity,
                check.note,
            )
        )
    return Report(tuple(results))
