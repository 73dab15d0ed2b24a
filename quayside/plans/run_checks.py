"""Acceptance checks on the outputs of a scorecard job run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.briefing.queries import executive_briefing
from quayside.functions.numbers import as_doubles, total
from quayside.functions.records import alias_columns
from quayside.history.queries import snapshot_diff
from quayside.operators.joins import join_null_safe, union_all
from quayside.plans.scorecard_job import DASHBOARD, Run
from quayside.scoring.queries import supplier_scorecard
from quayside.sources.last_run import LAST_RUN

# Maps each output that dashboards load to its key columns and control total column.
DASHBOARD_SOURCES = {
    "scorecard": (["supplier_id"], "total_landed_spend"),
    "scenario_results": (["scenario_name", "supplier_id"], "scenario_landed_spend_usd"),
    DASHBOARD: (["po_id"], "landed_spend_usd"),
}


def compare_with_fresh_reports(run: Run, output_folder: str) -> DataFrame:
    """Join a run's per-supplier results to reports recomputed from its output folder alone.

    The results match if the reports load the same settings that the run used.
    """
    spark = run.snapshot.sparkSession
    score = F.col("composite_risk_score")
    reports = [
        (run.snapshot, alias_columns(snapshot_risk_score=score)),
        (
            run.reports["alerts"].groupBy("supplier_id").count(),
            alias_columns(alert_count=F.col("count")),
        ),
        (
            supplier_scorecard(spark, output_folder),
            alias_columns(report_risk_score=score, report_rag=F.col("rag_status")),
        ),
        (
            executive_briefing(spark, output_folder),
            alias_columns(briefing_line_no=F.col("line_no")),
        ),
        (snapshot_diff(spark, output_folder), ["risk_score_delta", "rag_changed"]),
    ]
    comparison = run.reports["scorecard"].select("supplier_id", score, "rag_status")
    for report, columns in reports:
        comparison = join_null_safe(
            comparison, report.select("supplier_id", *columns), ["supplier_id"], "left"
        )
    return as_doubles(comparison.fillna(0, "alert_count"))


def read_published_totals(spark: SparkSession, output_folder: str) -> DataFrame:
    """Return the row count, distinct key count and total landed spend of each dashboard source.

    Like an external consumer, this starts from the fixed manifest path and uses only the standard
    JSON and CSV readers.
    """
    manifest_path = f"{output_folder}/{LAST_RUN}"
    manifest = spark.read.json(manifest_path, multiLine=True).first()
    totals = []
    for name, (key_columns, amount_column) in DASHBOARD_SOURCES.items():
        path = f"{output_folder}/{manifest.outputs[name]}"
        aggregations = alias_columns(
            snapshot_tag=manifest.snapshot_tag,
            output_name=name,
            address=f"{manifest_path}#/outputs/{name}",
            row_count=F.count("*"),
            key_count=F.count_distinct(F.struct(*key_columns)),
            landed_total=total(F.col(amount_column).cast("decimal(38,6)")).cast(
                "double"
            ),
        )
        totals.append(
            spark.read.csv(path, header=True, escape='"', multiLine=True).agg(
                *aggregations
            )
        )
    return union_all(totals)
