"""The command line runner writes an analysis of a table folder as Parquet."""

from __future__ import annotations

import os
import tempfile

from oeekit.__main__ import available, main
from oeekit.operators.downtime import downtime_pareto
from oeekit.sources.tables import read_table


def test_runner_writes_the_analysis(spark, small_tables):
    assert "downtime_pareto" in available() and "kpi_summary" in available()
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "pareto")
    main(["downtime_pareto", small_tables, out])
    written = spark.read.parquet(out)
    expected = downtime_pareto(read_table(spark, small_tables, "production_log"))
    assert sorted(map(tuple, written.collect())) == sorted(map(tuple, expected.collect()))
