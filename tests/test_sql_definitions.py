"""Compare each report with its simpler reference SQL definition, executed in DuckDB."""

import pytest

from quayside.catalogue import reports
from quayside.definitions import read_definitions, build_standalone_sql
from quayside.session import session_options
from tests.support import SIMULATED_CLUSTER_CONF, assert_same_table, run_sql

REPORTS = reports()
DEFINITIONS = read_definitions()
REPORTS_WITH_SQL = [name for name in REPORTS if name in DEFINITIONS]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(spark, report_name, folder):
    report_df = REPORTS[report_name](spark, folder)
    assert_same_table(
        report_df.toArrow(),
        run_sql(build_standalone_sql(report_name, DEFINITIONS), folder),
    )
    return report_df


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_sample_data(spark, sample_dir, name):
    check(spark, name, sample_dir)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_report_matches_sql_on_edge_cases_without_broadcasts(
    spark, awkward_dir, name, capsys
):
    with session_options(spark, SIMULATED_CLUSTER_CONF):
        check(spark, name, awkward_dir).explain()
    plan = capsys.readouterr().out
    assert not [op for op in (*UNSCALABLE_OPERATORS, "BroadcastExchange") if op in plan]
