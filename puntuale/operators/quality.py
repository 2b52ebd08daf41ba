"""Data-quality checks. Each check reports violations; none removes or alters rows.

A rule is ``not_null``, ``unique`` (one column: non-NULL values seen twice or
more; several columns: tuples seen twice or more with NULLs equal) or
``accepted_range`` (values outside ``[low, high]``; bounds and NULL pass).
``error`` rules gate the models that read a failing model; ``warn`` rules only
report.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from puntuale.operators.punctuality import LATEST_STOP_REPORTS_CTE
from puntuale.operators.staging import STAGE_TRIP_UPDATES_CTE, STAGE_VEHICLE_POSITIONS_CTE


@dataclass(frozen=True)
class Rule:
    model: str
    check: str  # not_null | unique | accepted_range
    columns: tuple[str, ...]
    severity: str = "error"
    low: float | None = None
    high: float | None = None

    @property
    def column_names(self) -> str:
        return ",".join(self.columns)


def _not_null(model: str, *columns: str) -> list[Rule]:
    return [Rule(model, "not_null", (c,)) for c in columns]


# Accepted ranges: arrival delay in minutes, the city's bounding box, and vehicle speed.
DELAY_RANGE = (-60.0, 120.0)
LATITUDE_RANGE = (40.9, 41.3)
LONGITUDE_RANGE = (16.6, 17.1)
SPEED_RANGE = (0.0, 120.0)

# The build's 26 rules, model by model.
DEFAULT_RULES: tuple[Rule, ...] = tuple(
    [Rule("stg_trip_updates", "unique", ("entity_id", "feed_at"), "warn")]
    + _not_null("stg_trip_updates", "entity_id", "trip_id", "stop_id", "feed_at")
    + [Rule("stg_trip_updates", "accepted_range", ("arrival_delay",), "warn", *DELAY_RANGE),
       Rule("stg_vehicle_positions", "unique", ("entity_id", "feed_at"), "warn")]
    + _not_null("stg_vehicle_positions", "entity_id", "trip_id", "vehicle_id")
    + [Rule("stg_vehicle_positions", "accepted_range", ("latitude",), "warn", *LATITUDE_RANGE),
       Rule("stg_vehicle_positions", "accepted_range", ("longitude",), "warn", *LONGITUDE_RANGE),
       Rule("stg_vehicle_positions", "accepted_range", ("speed",), "warn", *SPEED_RANGE)]
    + _not_null("stg_routes", "route_id") + [Rule("stg_routes", "unique", ("route_id",))]
    + _not_null("stg_stops", "stop_id") + [Rule("stg_stops", "unique", ("stop_id",))]
    + _not_null("stg_stop_times", "trip_id", "stop_id")
    + [Rule("int_trip_updates", "unique", ("trip_id", "stop_id", "stop_sequence", "dt"))]
    + _not_null("int_trip_updates", "trip_id", "arrival_delay", "dt")
    + _not_null("mart_otp_summary", "dt", "route_id")
    + [Rule("mart_otp_summary", "unique", ("dt", "route_id"))]
)


def outside_range(column: str, low: float | None, high: float | None) -> Column:
    """True when the value lies below ``low`` or above ``high``; bounds and NULL pass."""
    c = F.col(column)
    cond = F.lit(False)
    if low is not None:
        cond = cond | (c < F.lit(low))
    if high is not None:
        cond = cond | (c > F.lit(high))
    return F.coalesce(cond, F.lit(False))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: the number of NULL values, 0 included. A single pass over ``df``."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_v{i}") for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_v{i}").cast("bigint").alias("violations"))
                     for i, c in enumerate(columns)])
    return counts.select(F.inline(rows))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` occurring more than once, with their counts."""
    return (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_unique_combination(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Tuples of ``columns`` occurring more than once (NULLs group together), with their counts."""
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_range(df: DataFrame, column: str, low: float | None, high: float | None) -> DataFrame:
    """One row: the number of values outside ``[low, high]``."""
    return df.agg(F.count_if(outside_range(column, low, high)).cast("bigint").alias("violations"))


def range_report(models: Mapping[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """Per ``accepted_range`` rule: model, column, bounds and the number of values outside them.

    All range rules of one model share a single aggregate pass.
    """
    parts: list[DataFrame] = []
    for model in dict.fromkeys(r.model for r in rules):
        model_rules = [r for r in rules if r.model == model and r.check == "accepted_range"]
        counts = models[model].agg(*[F.count_if(outside_range(r.columns[0], r.low, r.high)).alias(f"_v{i}")
                                     for i, r in enumerate(model_rules)])
        rows = [F.struct(F.lit(r.model).alias("model"), F.lit(r.columns[0]).alias("column_name"),
                         F.lit(r.low).cast("double").alias("low"), F.lit(r.high).cast("double").alias("high"),
                         F.col(f"_v{i}").cast("bigint").alias("violations")) for i, r in enumerate(model_rules)]
        parts.append(counts.select(F.inline(F.array(*rows))))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def _rule_struct(rule: Rule, violations: Column) -> Column:
    return F.struct(F.lit(rule.model).alias("model"), F.lit(rule.check).alias("check_name"),
                    F.lit(rule.column_names).alias("column_names"), F.lit(rule.severity).alias("severity"),
                    violations.cast("bigint").alias("violations"))


def evaluate_rules(models: Mapping[str, DataFrame], rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Violation count and status of every rule, as one DataFrame.

    Row-level rules (``not_null``, ``accepted_range``) of a model share one
    aggregate pass; each ``unique`` rule is a grouped count whose partial
    aggregation runs before the shuffle.
    """
    parts: list[DataFrame] = []
    for model in dict.fromkeys(r.model for r in rules):
        df = models[model]
        model_rules = [r for r in rules if r.model == model]
        row_rules = [r for r in model_rules if r.check != "unique"]
        if row_rules:
            conds = [F.col(r.columns[0]).isNull() if r.check == "not_null"
                     else outside_range(r.columns[0], r.low, r.high) for r in row_rules]
            counts = df.agg(*[F.count_if(c).alias(f"_v{i}") for i, c in enumerate(conds)])
            parts.append(counts.select(F.inline(F.array(*[_rule_struct(r, F.col(f"_v{i}"))
                                                          for i, r in enumerate(row_rules)]))))
        for rule in (r for r in model_rules if r.check == "unique"):
            keyed = df.where(F.col(rule.columns[0]).isNotNull()) if len(rule.columns) == 1 else df
            dupes = check_unique_combination(keyed, rule.columns).agg(F.count(F.lit(1)).alias("_v"))
            parts.append(dupes.select(F.inline(F.array(_rule_struct(rule, F.col("_v"))))))
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    status = F.when(F.col("violations") == 0, F.lit("pass")).otherwise(F.col("severity"))
    return report.withColumn("status", status)


class QualityError(RuntimeError):
    """Raised when error-level rules have violations."""


def assert_no_errors(report: DataFrame) -> None:
    """Fail the build when any error-level rule of a report from :func:`evaluate_rules` has violations.

    The report is a handful of rows, one per rule, so collecting it is cheap.
    """
    failing = report.where((F.col("severity") == "error") & (F.col("violations") > 0)).collect()
    if failing:
        rules = ", ".join(f"{r.model}.{r.check_name}({r.column_names})={r.violations}" for r in failing)
        raise QualityError(f"error-level checks failed: {rules}")


# Equivalent DuckDB SQL over the input tables, which the tests compare with the Spark jobs.
CHECK_NOT_NULL_SQL = f"""WITH {STAGE_TRIP_UPDATES_CTE}
SELECT 'entity_id' AS column_name, CAST(count(*) FILTER (WHERE entity_id IS NULL) AS BIGINT) AS violations FROM stage_trip_updates
UNION ALL SELECT 'trip_id', CAST(count(*) FILTER (WHERE trip_id IS NULL) AS BIGINT) FROM stage_trip_updates
UNION ALL SELECT 'stop_id', CAST(count(*) FILTER (WHERE stop_id IS NULL) AS BIGINT) FROM stage_trip_updates
UNION ALL SELECT 'feed_at', CAST(count(*) FILTER (WHERE feed_at IS NULL) AS BIGINT) FROM stage_trip_updates"""
CHECK_UNIQUE_SQL = """
SELECT 'routes' AS table_name, route_id AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM routes WHERE route_id IS NOT NULL GROUP BY route_id HAVING count(*) > 1
UNION ALL SELECT 'stops', stop_id, CAST(count(*) AS BIGINT)
FROM stops WHERE stop_id IS NOT NULL GROUP BY stop_id HAVING count(*) > 1
UNION ALL SELECT 'route_aliases', route_id_rt, CAST(count(*) AS BIGINT)
FROM route_aliases WHERE route_id_rt IS NOT NULL GROUP BY route_id_rt HAVING count(*) > 1"""
CHECK_UNIQUE_COMBINATION_SQL = f"""WITH {STAGE_TRIP_UPDATES_CTE}
SELECT entity_id, feed_at, CAST(count(*) AS BIGINT) AS occurrences
FROM stage_trip_updates GROUP BY entity_id, feed_at HAVING count(*) > 1"""
CHECK_RANGE_SQL = f"""WITH {STAGE_TRIP_UPDATES_CTE}, {STAGE_VEHICLE_POSITIONS_CTE}
SELECT 'stg_trip_updates' AS model, 'arrival_delay' AS column_name, -60.0::DOUBLE AS low, 120.0::DOUBLE AS high,
       CAST(count(*) FILTER (WHERE arrival_delay < -60 OR arrival_delay > 120) AS BIGINT) AS violations FROM stage_trip_updates
UNION ALL SELECT 'stg_vehicle_positions', 'latitude', 40.9, 41.3,
       CAST(count(*) FILTER (WHERE latitude < 40.9 OR latitude > 41.3) AS BIGINT) FROM stage_vehicle_positions
UNION ALL SELECT 'stg_vehicle_positions', 'longitude', 16.6, 17.1,
       CAST(count(*) FILTER (WHERE longitude < 16.6 OR longitude > 17.1) AS BIGINT) FROM stage_vehicle_positions
UNION ALL SELECT 'stg_vehicle_positions', 'speed', 0.0, 120.0,
       CAST(count(*) FILTER (WHERE speed < 0 OR speed > 120) AS BIGINT) FROM stage_vehicle_positions"""


def _rule_sql(rule: Rule, relation: str) -> str:
    if rule.check == "not_null":
        count = f"(SELECT count(*) FROM {relation} WHERE {rule.columns[0]} IS NULL)"
    elif rule.check == "accepted_range":
        c = rule.columns[0]
        count = f"(SELECT count(*) FROM {relation} WHERE {c} < {rule.low} OR {c} > {rule.high})"
    else:
        cols = ", ".join(rule.columns)
        where = f"WHERE {rule.columns[0]} IS NOT NULL" if len(rule.columns) == 1 else ""
        count = f"(SELECT count(*) FROM (SELECT {cols} FROM {relation} {where} GROUP BY ALL HAVING count(*) > 1))"
    return (f"SELECT '{rule.model}' AS model, '{rule.check}' AS check_name, '{rule.column_names}' AS column_names, "
            f"'{rule.severity}' AS severity, CAST({count} AS BIGINT) AS violations")


_MODEL_RELATIONS = {
    "stg_trip_updates": "stage_trip_updates", "stg_vehicle_positions": "stage_vehicle_positions",
    "stg_routes": "routes", "stg_stops": "stops", "stg_stop_times": "stop_times",
    "int_trip_updates": "stop_observations", "mart_otp_summary": "daily_route_otp",
}
RUN_QUALITY_CHECKS_SQL = (
    f"WITH {LATEST_STOP_REPORTS_CTE}, {STAGE_VEHICLE_POSITIONS_CTE}, rules AS ("
    + "\nUNION ALL ".join(_rule_sql(r, _MODEL_RELATIONS[r.model]) for r in DEFAULT_RULES)
    + ") SELECT *, CASE WHEN violations = 0 THEN 'pass' ELSE severity END AS status FROM rules"
)
