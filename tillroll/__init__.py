"""tillroll: restaurant and retail back-office analytics on Spark.

The package is a set of DataFrame-to-DataFrame operators (``tillroll.operators``),
typed readers for the landed tables (``tillroll.sources``), reusable column
expressions (``tillroll.functions``), composed jobs that read a table folder and
return a result (``tillroll.plans``) and Structured Streaming jobs
(``tillroll.streaming``).
"""

from tillroll.session import build_session, store_root

__all__ = ["build_session", "store_root"]
