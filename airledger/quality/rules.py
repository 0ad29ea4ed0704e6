"""User-defined data quality rules, configured as table rows rather than in code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airledger.operators.staging import get_measure_columns
from airledger.quality.checks import Report, Result


def evaluate_rules(facts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one result per rule. ``outside`` rules count out-of-range values and ``missing`` rules count nulls.

    Facts are pre-aggregated to a count per measure and value, so they are scanned once regardless of the number
    of rules. A rule with an unknown measure or kind reports no violations.
    """
    counts_df = (
        facts.unpivot([], get_measure_columns(facts), "measure_name", "reading")
        .groupBy("measure_name", "reading")
        .count()
    )
    predicate = """CASE rule_kind
                      WHEN 'missing' THEN reading IS NULL
                      WHEN 'outside' THEN reading < nanvl(low_bound, null) OR reading > nanvl(high_bound, null) END"""
    violations_df = (
        counts_df.join(rules, "measure_name")
        .filter(predicate)
        .groupBy("rule_id")
        .agg(F.sum("count").alias("value"))
    )
    return (
        rules.join(violations_df, "rule_id", "left")
        .fillna({"value": 0})
        .selectExpr(
            "rule_id",
            "rule_name",
            "(value = 0) = expect_zero AS passed",
            "value",
            "severity",
            "note",
        )
    )


def append_rule_results(report: Report, facts: DataFrame, rules: DataFrame) -> Report:
    """Return the report with one result appended per user-defined rule, so that the quality gate includes them."""
    result_rows = sorted(
        evaluate_rules(facts, rules).collect(), key=lambda row: row.rule_id
    )
    rule_results = (
        Result(
            check_no, row.rule_name, row.passed, row.value, row.severity, row.note or ""
        )
        for check_no, row in enumerate(result_rows, len(report.results) + 1)
    )
    return Report((*report.results, *rule_results))
