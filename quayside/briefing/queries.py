"""Queries that build the executive briefing and its sections from a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from quayside.functions.numbers import as_doubles
from quayside.operators.running import with_row_numbers
from quayside.scoring.scorecard import rank_by_risk, build_scorecard
from quayside.sources.scratch import create_scratch_folder, stage
from quayside.sources.tables import Tables
