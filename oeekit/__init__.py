"""OEE analytics on Spark.

Composable DataFrame-in, DataFrame-out operators for manufacturing production logs:
overall equipment effectiveness (availability x performance x quality), losses,
reliability, scrap and sigma level, downtime Pareto tables, rankings, alerts,
trends and forecasts, plus ingest of raw CSV and workbook reports and
Structured Streaming jobs that keep results current as rows arrive.
"""

from oeekit.config import OeeConfig, DEFAULT_CONFIG

__all__ = ["OeeConfig", "DEFAULT_CONFIG"]
