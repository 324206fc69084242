"""Visits from a live clickstream.

Every micro-batch adds the visits found in it to a table; joined, they are the
visits of all events so far.  A late event can so lengthen a visit or join
two, however late it comes, and no state has to be kept for it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shoplens.operators.visits import GAP_MINUTES, VISIT_COLUMNS, join_visits, visitor_sessions
from shoplens.streaming.consumer import ConsumerSettings
from shoplens.streaming.sinks import BatchTable

VISIT_PARTS = "visit_parts"


def start_visits(events: DataFrame, settings: ConsumerSettings, gap_minutes: int = GAP_MINUTES) -> StreamingQuery:
    """Start adding each micro-batch's visits to the table ``visit_parts``."""
    table = BatchTable(VISIT_PARTS, settings.database)
    writer = events.writeStream.queryName(VISIT_PARTS).foreachBatch(lambda batch, batch_id: table(visitor_sessions(batch, gap_minutes), batch_id))
    writer = writer.option("checkpointLocation", posixpath.join(settings.checkpoint_root, VISIT_PARTS))
    return (writer.trigger(availableNow=True) if settings.available_now else writer.trigger(processingTime=settings.trigger)).start()


def visits_so_far(parts: DataFrame, gap_minutes: int = GAP_MINUTES) -> DataFrame:
    """The visits of all micro-batches together."""
    return join_visits(parts.select(*VISIT_COLUMNS), gap_minutes)
