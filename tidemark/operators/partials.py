"""Summaries kept by month, from which reports over a whole table are added up.

A month is summarised again only after its rows were written again, so a report
after a load reads that load's months and one summary row per group and month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.merge import KeyedTable, month_number


class MonthlyPartials:
    """Partial results of ``table`` by month and ``groups``, kept in ``folder``.

    ``summarize`` turns grouped rows into columns that can be combined later,
    such as counts, sums and extremes.
    """

    def __init__(self, table: KeyedTable, folder: str, groups: list[str],
                 summarize: Callable[..., DataFrame]):
        self.table, self.groups, self.summarize = table, groups, summarize
        self.store = KeyedTable(table.spark, folder, ["month", *groups], "month_start")

    def refresh(self) -> list[int]:
        """Summarise the months written since the last refresh, and return them."""
        folders, known = self.table.month_folders(), set()
        if self.store.exists():
            known = {tuple(r) for r in self.store.read().select("month", "source").distinct().collect()}
        changed = [month for month, folder in folders.items() if (month, folder) not in known]
        if changed or not known:
            sources = self._sources({month: folders[month] for month in changed})
            rows = self.table.read_months(changed).withColumn("month", month_number(self.table.time))
            partials = self.summarize(rows.groupBy("month", F.trunc(self.table.time, "month").alias("month_start"),
                                                   *self.groups))
            self.store.merge(partials.join(F.broadcast(sources), "month"))
        return sorted(changed)

    def _sources(self, folders: dict[int, str]) -> DataFrame:
        return self.table.spark.createDataFrame(list(folders.items()), "month int, source string")

    def read(self) -> DataFrame:
        """The partial results of all current rows; groups that left a month are left out."""
        return self.store.read().join(F.broadcast(self._sources(self.table.month_folders())), ["month", "source"]) \
            .drop("month", "month_start", "source")
