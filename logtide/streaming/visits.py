"""The blocklist job: visit lines in, surviving lines and a quarantine out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logtide.operators import blocklist as bl
from logtide.streaming.words import DEFAULT_TRIGGER, write_batch_output


def start_blocklist_filter(
    visits: DataFrame,
    blocklist: DataFrame,
    kept_root: str,
    rejects_root: str,
    checkpoint: str,
    list_name: str = "visitors",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Drop visits whose visitor is listed; emit the other lines unchanged.

    ``visits`` is a stream with ``visit_id`` and ``line``.  The anti join
    broadcasts the blocked keys while they are small.  Lines without a key go to
    the quarantine instead of failing the job.  Both outputs are appended per micro-batch (latest attempt wins).
    """
    blocked = bl.blocked_keys(blocklist, list_name)

    def handle(batch: DataFrame, batch_id: int) -> None:
        keyed = bl.key_by_field(batch).persist()
        try:
            rejects = bl.blocklist_rejects(keyed).select("visit_id", "line")
            write_batch_output(rejects, rejects_root, batch_id)
            kept = bl.filter_blocklist(keyed, blocked).select("visit_id", "key", "line")
            write_batch_output(kept, kept_root, batch_id)
        finally:
            keyed.unpersist()

    return (
        visits.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
