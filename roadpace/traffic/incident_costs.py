"""Vehicle delays caused by the incidents in the control room's log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    get,
    hour,
    struct,
    when,
)

from roadpace.functions import clock
from roadpace.operators.percentiles import percentile, rank_values
from roadpace.plans.readings import filter_identified_vehicles, read_readings
from roadpace.plans.tracks import build_legs
from roadpace.sources.scratch import materialize
from roadpace.sources.tables import read_table

_BASELINE_KEYS = ["from_site", "to_site", "weekend", "start_hour"]


def compute_incident_costs(legs: DataFrame, reports: DataFrame) -> DataFrame:
    """For each `report_id`, count the legs that started at one of its sites during the incident and sum their delay.

    A leg's baseline is the median travel time of unaffected legs with the same segment, day type and hour. A leg
    counts once per report. A report row with a null site or time, or with reversed times, matches no legs.
    """
    interval = struct("report_id", "reported_from", "reported_until")
    # Each site has few incident intervals regardless of traffic volume, so each leg filters its site's array in place.
    site_intervals = materialize(
        reports.groupBy(col("site_id").alias("from_site")).agg(
            collect_set(interval).alias("spells")
        )
    )
    active_reports = F.filter(
        "spells",
        lambda report: col("from_time").between(
            report.reported_from, report.reported_until
        ),
    )
    tagged_legs = materialize(
        legs.join(site_intervals, "from_site", "left")
        .withColumns(
            {"weekend": clock.is_weekend("from_time"), "start_hour": hour("from_time")}
        )
        .select(
            "plate",
            *_BASELINE_KEYS,
            "travel_seconds",
            array_distinct(active_reports.report_id).alias("report_ids")
        )
    )
    affected_legs = tagged_legs.withColumn("report_id", explode("report_ids"))
    affected_keys = materialize(affected_legs.select(*_BASELINE_KEYS).distinct())
    unaffected_legs = tagged_legs.filter(get("report_ids", 0).isNull()).join(
        affected_keys, _BASELINE_KEYS, "left_semi"
    )
    baselines = rank_values(
        unaffected_legs, _BASELINE_KEYS, "travel_seconds"
    ).aggregate([], percentile("travel_seconds", 0.5).alias("usual_seconds"))
    compared_seconds = when(col("usual_seconds").isNotNull(), col("travel_seconds"))
    costs = (
        affected_legs.join(materialize(baselines), _BASELINE_KEYS, "left")
        .groupBy("report_id")
        .agg(
            count("*").alias("legs"),
            count_distinct("plate").alias("plates"),
            count("usual_seconds").alias("compared_legs"),
            F.sum(compared_seconds - col("usual_seconds")).alias("delay_seconds"),
            (F.sum(compared_seconds) / F.sum("usual_seconds")).alias("slowdown"),
        )
    )
    all_report_ids = reports.select("report_id").distinct()
    return all_report_ids.join(costs, "report_id", "left").fillna(
        0, ["legs", "plates", "compared_legs"]
    )


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of vehicles affected by each reported incident and their delay relative to normal traffic."""
    legs = build_legs(filter_identified_vehicles(read_readings(spark, data_dir)))
    return compute_incident_costs(legs, read_table(spark, data_dir, "incident_reports"))
