"""Streaming vehicle tables: speeding alerts, trips, and where each plate was last seen."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from roadpace.functions import clock
from roadpace.operators.ordered import build_ordered_groups
from roadpace.operators.scans import lag, running_max
from roadpace.plans.readings import (
    filter_identified_vehicles,
    site_readings,
    filter_with_plate,
)
from roadpace.plans.tracks import MAX_GAP_SECONDS, build_legs
from roadpace.sources.partitioned import PartitionedTable, with_day
from roadpace.sources.scratch import materialized
from roadpace.streaming.jobs import StreamJob, LateArrivalRoutingJob
from roadpace.streaming.state import (
    Cells,
    ChangeLog,
    append_and_compact,
    touched_cells,
    unseen,
)
from roadpace.vehicles.enforcement import is_speeding
from roadpace.vehicles.movements import with_speed

_SIGHTINGS_SCHEMA = {"plate": "string", "seen_at": "timestamp_ntz", "site_id": "bigint"}
_ALERTS_SCHEMA = {
    "plate": "string",
    "from_time": "timestamp_ntz",
    "from_site": "bigint",
    "to_time": "timestamp_ntz",
    "to_site": "bigint",
    "travel_seconds": "double",
    "metres": "bigint",
    "speed_kmh": "double",
}
_TRIPS_SCHEMA = {
    "plate": "string",
    "start_time": "timestamp_ntz",
    "end_time": "timestamp_ntz",
    "first_site": "bigint",
    "last_site": "bigint",
    "sightings": "bigint",
}
_LAST_SEEN_SCHEMA = {
    "plate": "string",
    "first_time": "timestamp_ntz",
    "first_site": "bigint",
    "last_time": "timestamp_ntz",
    "last_site": "bigint",
}


class _SightingsJob(LateArrivalRoutingJob):
    @cached_property
    def sightings(self) -> PartitionedTable:
        """The table of deduplicated sightings."""
        return self.daily_table("sightings", _SIGHTINGS_SCHEMA)


class SectionSpeedingJob(_SightingsJob):
    """Maintains the `alerts` table. An alert is retracted when a late sighting falls between its two endpoints."""

    @cached_property
    def alerts(self) -> ChangeLog:
        """The legs above the speed limit, partitioned by start day."""
        return self.change_log("alerts", _ALERTS_SCHEMA)

    def update(self, passages: DataFrame, batch_id: int) -> None:
        incoming = with_day(
            filter_identified_vehicles(site_readings(passages, self.tables["lanes"])),
            "seen_at",
        )
        with touched_cells(
            incoming, "plate", "seen_at", MAX_GAP_SECONDS
        ) as affected_cells:
            append_and_compact(
                self.sightings,
                unseen(incoming, self.sightings, affected_cells, "seen_at"),
            )
            # A bucket spans the maximum leg duration, so affected legs start in the sighting's bucket or the previous one.
            legs = build_legs(
                affected_cells.widened(1, 1).read(self.sightings, "seen_at")
            )
            speeding_legs = with_day(
                with_speed(legs, self.tables).filter(is_speeding()), "from_time"
            )
            self.alerts.refresh(
                affected_cells.widened(1, 0), "from_time", speeding_legs
            )

    def result(self) -> DataFrame:
        return self.alerts.read().select(*_ALERTS_SCHEMA)


class VehicleTripsJob(_SightingsJob):
    """Maintains the `trips` table by incremental sessionization.

    A new sighting can extend or merge trips but never split one. It is therefore treated as a single-sighting trip and
    merged with adjacent stored trips, so even a multi-day trip is never recomputed from its sightings. The merge is
    not idempotent: a replay would double-count the sighting. To prevent that, the trips table records its last batch
    ID, and only then is the sighting appended to `sightings`.
    """

    @cached_property
    def trips(self) -> ChangeLog:
        """The trips, partitioned by end day."""
        return self.change_log("trips", _TRIPS_SCHEMA)

    def update(self, passages: DataFrame, batch_id: int) -> None:
        incoming = with_day(
            filter_with_plate(site_readings(passages, self.tables["lanes"])), "seen_at"
        )
        with (
            touched_cells(
                incoming, "plate", "seen_at", MAX_GAP_SECONDS
            ) as affected_cells,
            materialized(
                unseen(incoming, self.sightings, affected_cells, "seen_at")
            ) as new_sightings,
        ):
            if self.trips.table.manifest().last_batch != batch_id:
                candidate_trips = self._trips_during(affected_cells.widened(1, 1))
                singleton_trips = new_sightings.select(
                    "plate", "seen_at", "seen_at", "site_id", "site_id", lit(1)
                )
                merged = _merge_trips(
                    candidate_trips.select(*_TRIPS_SCHEMA).union(singleton_trips)
                )
                self.trips.exchange(
                    candidate_trips, with_day(merged, "end_time"), batch_id
                )
            append_and_compact(self.sightings, new_sightings)

    def _trips_during(self, cells: Cells) -> DataFrame:
        """Read the stored trips that overlap the time range of their plate's cells."""
        days = [
            day
            for day in self.trips.table.partitions()
            if day >= min(cells.days, default=date.max)
        ]
        bucket_ranges = (
            cells.table.groupBy("plate")
            .agg(F.min("slot"), F.max("slot"))
            .toDF("touched", "first", "last")
        )
        overlaps = (
            (col("plate") == col("touched"))
            & (clock.time_bucket("start_time", cells.seconds) <= col("last"))
            & (clock.time_bucket("end_time", cells.seconds) >= col("first"))
        )
        in_range = (col("start_time") < clock.timestamp_literal(cells.end)) & (
            col("end_time") >= clock.timestamp_literal(cells.start)
        )
        return self.trips.read(
            days,
            lambda stored: stored.filter(in_range).join(
                bucket_ranges, overlaps, "left_semi"
            ),
        )

    def result(self) -> DataFrame:
        return self.trips.read().select(*_TRIPS_SCHEMA)


def _merge_trips(trips: DataFrame) -> DataFrame:
    """Merge each plate's trips that overlap or are at most `MAX_GAP_SECONDS` apart."""
    return (
        build_ordered_groups(trips, ["plate"], ["start_time", "first_site"])
        .scan(reach=running_max("end_time"))
        .scan(reached=lag("reach"))
        .number_runs(
            "trip_no", clock.seconds_between("reached", "start_time") <= MAX_GAP_SECONDS
        )
        .aggregate(
            ["trip_no"],
            F.min(struct("start_time", "first_site")).alias("first"),
            F.max(struct("end_time", "last_site")).alias("last"),
            F.sum("sightings").alias("sightings"),
        )
        .select("plate", "first.*", "last.*", "sightings")
    )


class LastSeenJob(StreamJob):
    """Maintains the `last_seen` table.

    Each batch appends one row per plate without reading existing state. On read or compaction, a plate's rows are
    merged into its earliest and latest sighting, so the result does not depend on arrival order.
    """

    @cached_property
    def table(self) -> PartitionedTable:
        """The backing table, which has a single partition."""
        return PartitionedTable(
            self.spark,
            f"{self.folder}/last_seen",
            {**_LAST_SEEN_SCHEMA, "part": "bigint"},
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.manifest().last_batch != batch_id:
            readings = filter_with_plate(site_readings(batch, self.tables["lanes"]))
            incoming = readings.select(
                "plate", "seen_at", "site_id", "seen_at", "site_id", lit(0)
            )
            self.table.append(
                _aggregate_first_and_last(incoming.toDF(*self.table.schema)), batch_id
            )
        self.table.compact(_aggregate_first_and_last)

    def result(self) -> DataFrame:
        return _aggregate_first_and_last(self.table.read()).select(*_LAST_SEEN_SCHEMA)


def _aggregate_first_and_last(rows: DataFrame) -> DataFrame:
    first = F.min(struct("first_time", "first_site"))
    last = F.max(struct("last_time", "last_site"))
    merged = rows.groupBy("plate", "part").agg(first.alias("first"), last.alias("last"))
    return merged.select("plate", "first.*", "last.*", "part")


def stream_section_speeding(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Emit an alert for each leg whose average speed exceeds the limit, as passages arrive."""
    return SectionSpeedingJob.catch_up(spark, data_dir, folder)


def stream_vehicle_trips(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Build vehicle trips incrementally, merging trips when a late passage closes the gap between them."""
    return VehicleTripsJob.catch_up(spark, data_dir, folder)


def stream_last_seen_upsert(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the site and time of each plate's first and last sighting. Late passages are never dropped."""
    return LastSeenJob.catch_up(spark, data_dir, folder)
