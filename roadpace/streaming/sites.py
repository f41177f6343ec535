"""Live traffic per site, in sliding windows."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from roadpace.functions import clock
from roadpace.functions.speed import is_valid_reading
from roadpace.plans.readings import site_readings
from roadpace.sources.partitioned import PartitionedTable, with_day
from roadpace.streaming.jobs import LateArrivalRoutingJob
from roadpace.streaming.state import (
    ChangeLog,
    append_and_compact,
    touched_cells,
    unseen,
)

WINDOW_SLIDE_SECONDS = 5 * clock.MINUTE
SLIDES_PER_WINDOW = 3

_DETECTIONS_SCHEMA = {
    "site_id": "bigint",
    "seen_at": "timestamp_ntz",
    "plate": "string",
    "lane_id": "bigint",
    "speed": "double",
}
_WINDOWS_SCHEMA = {
    "site_id": "bigint",
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "detections": "bigint",
    "mean_speed": "double",
}


class SiteTrafficJob(LateArrivalRoutingJob):
    """Maintains the detection count and mean valid speed per site and window, recomputing only affected windows."""

    @cached_property
    def detections(self) -> PartitionedTable:
        """The deduplicated detections."""
        return self.daily_table("detections", _DETECTIONS_SCHEMA)

    @cached_property
    def windows(self) -> ChangeLog:
        """The window aggregates, partitioned by window start date."""
        return self.change_log("windows", _WINDOWS_SCHEMA)

    def update(self, passages: DataFrame, batch_id: int) -> None:
        incoming = with_day(site_readings(passages, self.tables["lanes"]), "seen_at")
        overlap = SLIDES_PER_WINDOW - 1
        with touched_cells(
            incoming, "site_id", "seen_at", WINDOW_SLIDE_SECONDS
        ) as batch_cells:
            append_and_compact(
                self.detections,
                unseen(incoming, self.detections, batch_cells, "seen_at"),
            )
            recomputed = _aggregate_by_window(
                batch_cells.widened(overlap, overlap).read(self.detections, "seen_at")
            )
            self.windows.refresh(
                batch_cells.widened(overlap, 0),
                "window_start",
                with_day(recomputed, "window_start"),
            )

    def result(self) -> DataFrame:
        return self.windows.read().select(*_WINDOWS_SCHEMA)


def _aggregate_by_window(detections: DataFrame) -> DataFrame:
    window = F.window(
        "seen_at",
        f"{SLIDES_PER_WINDOW * WINDOW_SLIDE_SECONDS} seconds",
        f"{WINDOW_SLIDE_SECONDS} seconds",
    )
    return (
        detections.groupBy("site_id", window)
        .agg(
            count("*").alias("detections"),
            avg(when(is_valid_reading("speed"), col("speed"))).alias("mean_speed"),
        )
        .withColumns(
            {"window_start": col("window.start"), "window_end": col("window.end")}
        )
    )


def stream_site_traffic(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute volume and mean speed per site in 15-minute windows sliding every 5 minutes, as passages arrive."""
    return SiteTrafficJob.catch_up(spark, data_dir, folder)
