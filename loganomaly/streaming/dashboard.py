"""The dashboard: a report over the published results that stays current until it is stopped."""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from loganomaly.operators import reports
from loganomaly.sources import catalog


class Dashboard:
    """A running live feed and the report over the table that it shares with the batches."""

    def __init__(self, spark: SparkSession, query: StreamingQuery, table: str = catalog.RESULTS_TABLE) -> None:
        self.spark, self.query, self.table = spark, query, table
        self._stopped = threading.Event()

    def report(self, k: int = 10) -> DataFrame:
        """The k highest-scoring flagged rows of the table and the number of all; raises when the table is missing."""
        return reports.top_anomalies_with_total(self.spark.table(self.table), k)

    def watch(self, show: Callable[[list[Row]], None], seconds: float = 10) -> None:
        """Hand a new report to ``show`` every ``seconds`` until ``stop`` is called; raises when the live feed fails."""
        while not self._stopped.is_set():
            show(self.report().orderBy("rank").collect())
            self._stopped.wait(seconds)
            if self.query.exception() is not None:
                raise self.query.exception()

    def stop(self) -> None:
        """End the live feed and all watching. What has been published stays."""
        self._stopped.set()
        self.query.stop()
