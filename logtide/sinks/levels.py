"""Tables that grow by small steps and stay cheap to read and to extend.

A job that runs for months writes a few rows per step.  Reading all steps' files,
or writing the whole table again at every step, costs more with each step.  Here
a step writes only its own rows.  Every ``fan`` steps fill a page, which is
merged into one entry of the next level, where ``fan`` entries fill a page
again.  So a reader opens at most ``fan`` entries per level, and a row is written
once per level.  Steps count from 0, and old entries are never changed, so the
table can be read as it was before any step.

Files lie under ``<root>/<level>/<page>/<entry>/<try>``.  A try counts once Spark
has marked it as finished, so a job that stops halfway leaves nothing visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FAN = 16


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and that Spark has finished writing."""
    marked = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marked.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marked)
    return sorted(status.getPath().getParent().toString() for status in found or [])


class LevelledTable:
    """Rows appended in numbered steps.

    ``merge`` brings the rows of several steps down to those that matter, and must
    not depend on how steps are put together.  One writer at a time may append.
    """

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], fan: int = FAN):
        self.spark, self.root, self.merge, self.fan = spark, root.rstrip("/"), merge, fan

    def _page(self, level: int, page: int) -> dict[int, str]:
        """Folder of each finished entry of a page."""
        found: dict[int, str] = {}
        for path in finished_folders(self.spark, f"{self.root}/{level}/{page}/*/*"):
            found.setdefault(page * self.fan + int(path.split("/")[-2]), path)
        return found

    def _write(self, rows: DataFrame, level: int, entry: int) -> None:
        page, place = divmod(entry, self.fan)
        rows.write.parquet(f"{self.root}/{level}/{page}/{place}/{uuid.uuid4().hex}")

    def _merge_page_before(self, level: int, entry: int) -> None:
        """Merges the page that is full once ``entry`` opens a new one."""
        if entry == 0 or entry % self.fan:
            return
        full = entry // self.fan - 1
        self._merge_page_before(level + 1, full)
        if full not in self._page(level + 1, full // self.fan):
            self._write(self.merge(self.spark.read.parquet(*self._page(level, full).values())), level + 1, full)

    def steps(self) -> int:
        """How many steps have been appended."""
        level, first = 0, {}
        while pages := self._page(level, 0):
            level, first = level + 1, pages
        steps = len(first)
        for lower in reversed(range(level - 1)):
            steps = steps * self.fan + len(self._page(lower, steps))
        return steps

    def append(self, rows: DataFrame, step: int | None = None) -> None:
        """Adds the rows of a step, by default the next one.  A step that is there already is left as it is."""
        step = self.steps() if step is None else step
        self._merge_page_before(0, step)
        if step not in self._page(0, step // self.fan):
            self._write(rows, 0, step)

    def folders(self, steps: int | None = None) -> list[str]:
        """Folders that together hold the first ``steps`` steps, by default all."""
        found, level = [], 0
        count = self.steps() if steps is None else steps
        while count:
            page = (count - 1) // self.fan
            entries = self._page(level, page)
            found += [entries[i] for i in range(page * self.fan, count)]
            level, count = level + 1, page
        return found

    def read(self, steps: int | None = None) -> DataFrame | None:
        """The merged rows of the first ``steps`` steps, by default of all; None if there are none."""
        folders = self.folders(steps)
        return self.merge(self.spark.read.parquet(*folders)) if folders else None
