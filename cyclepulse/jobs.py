"""Job entry points over a data folder.

Each function takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
(``trips``, ``trip_files``, ``trip_file_lines``), and returns a DataFrame. They
compose the sources, plans and operators of the library; none collects trips. Jobs that
write tables, and those that compare routes with a quantile of all routes, run when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cyclepulse.operators import quality
from cyclepulse.operators.stats import column_summary as _column_summary
from cyclepulse.plans import routes, segments
from cyclepulse.plans.trips import clean_trips as _clean_trips
from cyclepulse.plans.trips import invalid_trips
from cyclepulse.sources.tables import read_trips


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return _clean_trips(read_trips(spark, folder))


def _measures(spark: SparkSession, folder: str) -> DataFrame:
    return routes.route_measures(_clean(spark, folder))


def _measures_saved(spark: SparkSession, folder: str) -> DataFrame:
    """Route measures written once to the checkpoint folder.

    The top-route cuts compare every route with a quantile of all routes; that
    scalar subquery would otherwise scan and aggregate the trips a second time. The
    route table is far smaller than the trips, so saving it is cheap and the trips
    are read once.
    """
    from cyclepulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return _measures(spark, folder).checkpoint(eager=True)


# Cleaning and audits -------------------------------------------------------------

def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with known, non-negative duration, trimmed and enriched."""
    return _clean(spark, folder)


def invalid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips that cleaning rejects: unknown or negative duration."""
    return invalid_trips(read_trips(spark, folder))


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Type, row count and a repeatable example value of every trip column."""
    return quality.table_overview(read_trips(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per trip column, only for columns that have any."""
    return quality.null_counts(read_trips(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Exact repeated trip rows, counted without removing any."""
    return quality.duplicate_rows(read_trips(spark, folder))


def column_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-column nulls and numeric summary of the trip table."""
    return _column_summary(read_trips(spark, folder))


def conflicting_ride_ids(spark: SparkSession, folder: str) -> DataFrame:
    """ride_ids carried by rows that differ in some column."""
    return quality.conflicting_ids(read_trips(spark, folder), "ride_id")


# Segment statistics ---------------------------------------------------------------

def duration_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per rider type."""
    return segments.duration_by_rider(_clean(spark, folder))


def duration_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per start weekday and rider type, Monday first."""
    return segments.duration_by_weekday(_clean(spark, folder))


def duration_by_bike(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per bike type and rider type."""
    return segments.duration_by_bike(_clean(spark, folder))


def distance_by_bike(spark: SparkSession, folder: str) -> DataFrame:
    """Distance statistics per bike type and rider type."""
    return segments.distance_by_bike(_clean(spark, folder))


def duration_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per start month, years pooled, and rider type."""
    return segments.duration_by_month(_clean(spark, folder))


def duration_by_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per calendar month and rider type."""
    return segments.duration_by_year_month(_clean(spark, folder))


def weekend_duration_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics for weekend and weekday trips per rider type."""
    return segments.weekend_duration_by_rider(_clean(spark, folder))


def daily_trips_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean duration per day and rider type."""
    return segments.daily_trips_by_rider(_clean(spark, folder))


def duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duration quantiles per rider type at the default probabilities."""
    return segments.duration_quantiles(_clean(spark, folder))


def round_trip_share_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    """Share of named trips returning to their start station, per rider type."""
    return segments.round_trip_share_by_rider(_clean(spark, folder))


def station_departures(spark: SparkSession, folder: str) -> DataFrame:
    """Trips starting at each station by rider type."""
    return segments.station_departures(_clean(spark, folder))


def station_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Trips ending at each station by rider type."""
    return segments.station_arrivals(_clean(spark, folder))


def station_daily_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    return segments.station_daily_balance(_clean(spark, folder))


def hourly_profile_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and mean duration per hour of day, day kind and rider type."""
    return segments.hourly_profile_by_rider(_clean(spark, folder))


def segment_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Long table behind the six rider-segment bar charts."""
    return segments.segment_charts(_clean(spark, folder))


def approx_duration_by_rider(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and mean with approximate duration quartiles per rider type."""
    return segments.approx_duration_by_rider(_clean(spark, folder))


def approx_distance_by_bike(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and mean with approximate median distance per segment."""
    return segments.approx_distance_by_bike(_clean(spark, folder))


# Routes ---------------------------------------------------------------------------

def route_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Trips and total seconds per route for each rider type."""
    return routes.route_usage(_measures(spark, folder))


def route_trip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per route by rider type."""
    return routes.route_trip_counts(_measures(spark, folder))


def route_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Total seconds per route by rider type."""
    return routes.route_durations(_measures(spark, folder))


def route_usage_long(spark: SparkSession, folder: str) -> DataFrame:
    """Route usage, one row per route and rider type."""
    return routes.route_usage_long(_measures(spark, folder))


def route_usage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per route, start month and rider type."""
    return routes.route_usage_by_month(_clean(spark, folder))


def route_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance of every one-way route with a known distance."""
    return routes.route_distance(_measures(spark, folder))


def round_trip_bike_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Bike mix of every round-trip route."""
    return routes.round_trip_bike_mix(_measures(spark, folder))


def one_way_bike_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Bike mix of every one-way route."""
    return routes.one_way_bike_mix(_measures(spark, folder))


def casual_route_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Casual score of every route."""
    return routes.route_scores(_measures(spark, folder), "casual")


def member_route_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Member score of every route."""
    return routes.route_scores(_measures(spark, folder), "member")


def top_casual_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes at or above the 0.8 quantile of casual score."""
    return routes.top_routes(_measures_saved(spark, folder), "casual")


def top_member_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Routes at or above the 0.8 quantile of member score."""
    return routes.top_routes(_measures_saved(spark, folder), "member")


def top_casual_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Round trips among the top casual routes."""
    return routes.top_round_trips(_measures_saved(spark, folder), "casual")


def top_casual_one_ways(spark: SparkSession, folder: str) -> DataFrame:
    """One-way routes among the top casual routes."""
    return routes.top_one_ways(_measures_saved(spark, folder), "casual")


def top_member_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Round trips among the top member routes."""
    return routes.top_round_trips(_measures_saved(spark, folder), "member")


def top_member_one_ways(spark: SparkSession, folder: str) -> DataFrame:
    """One-way routes among the top member routes."""
    return routes.top_one_ways(_measures_saved(spark, folder), "member")


def round_trip_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top casual round trips with their bike mix."""
    return routes.round_trip_report(_measures_saved(spark, folder))


def one_way_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every one-way route with bike mix and mean distance."""
    return routes.one_way_report(_measures(spark, folder))


def casual_one_way_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top casual one-way routes with bike mix and mean distance."""
    return routes.casual_one_way_report(_measures_saved(spark, folder))


def member_one_way_report(spark: SparkSession, folder: str) -> DataFrame:
    """Top member one-way routes with bike mix and mean distance."""
    return routes.member_one_way_report(_measures_saved(spark, folder))


def route_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Duration statistics per directed route and rider type."""
    return routes.route_duration_stats(_clean(spark, folder))


def round_trip_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Column summary of the round-trip report."""
    return routes.round_trip_summary(_measures_saved(spark, folder))


def one_way_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Column summary of the one-way report."""
    return routes.one_way_summary(_measures(spark, folder))


def approx_route_count(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct routes of each kind."""
    return routes.approx_route_count(_clean(spark, folder))


def approx_top_casual_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Top casual routes with an approximate 0.8-quantile threshold."""
    return routes.approx_top_routes(_measures_saved(spark, folder), "casual")


def saved_route_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Top routes of both rider types, ranked from a saved route table alone."""
    from cyclepulse.session import run_folder
    from cyclepulse.sources.checkpoint import save_table

    path = run_folder(spark, "route_usage")
    save_table(route_usage(spark, folder), path)
    return routes.route_ranking(spark.read.parquet(path))


def campaign_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """When casual riders use each of their top routes most, to time promotions there."""
    from cyclepulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return routes.campaign_calendar(routes.casual_calendar(_clean(spark, folder)).checkpoint())


# Stations and demand --------------------------------------------------------------

def station_directory(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per station with its id, position and traffic."""
    from cyclepulse.plans import stations
    from cyclepulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return stations.station_directory(read_trips(spark, folder))


def nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest station to every place where bikes are taken or left off a station."""
    from cyclepulse.plans import stations

    return stations.nearest_station(read_trips(spark, folder), station_directory(spark, folder))


def station_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Stations divided into areas that trips rarely leave."""
    from cyclepulse.plans import areas

    return areas.station_areas(_clean(spark, folder))


def peak_bikes_in_use(spark: SparkSession, folder: str) -> DataFrame:
    """The most bikes out at one moment of each day, to size the fleet."""
    from cyclepulse.plans import demand
    from cyclepulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return demand.peak_bikes_in_use(read_trips(spark, folder))


def rebalancing_plan(spark: SparkSession, folder: str) -> DataFrame:
    """The shortest overnight moves that undo each day's imbalance between stations."""
    from cyclepulse.plans import rebalancing

    return rebalancing.rebalancing_plan(read_trips(spark, folder), station_directory(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Daily trips per rider type for the next four weeks, and a test on the last four."""
    from cyclepulse.plans import demand
    from cyclepulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return demand.demand_forecast(_clean(spark, folder))


def casual_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """When casual demand at each station steps up or down."""
    from cyclepulse.plans import seasons

    return seasons.casual_seasons(_clean(spark, folder))


def rider_gap_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Differences in mean duration between rider types, each with its 95% range."""
    from cyclepulse.plans import intervals

    return intervals.rider_gap_intervals(_clean(spark, folder))


def duration_gap_factors(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the riders' gap in mean duration their choice of trips explains."""
    from cyclepulse.plans import gap_factors

    return gap_factors.duration_gap_factors(_clean(spark, folder))


def casual_round_tours(spark: SparkSession, folder: str) -> DataFrame:
    """Each station's best round tour over two others, along routes that casual riders use."""
    from cyclepulse.plans import tours

    return tours.casual_round_tours(_clean(spark, folder))


def casual_longer_odds(spark: SparkSession, folder: str) -> DataFrame:
    """How often a casual trip outlasts a member trip, per bike type and over all."""
    from cyclepulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return segments.casual_longer_odds(_clean(spark, folder))


# Export folder --------------------------------------------------------------------

def _folder_tables(spark: SparkSession, folder: str):
    from cyclepulse.sources.tables import read_trip_file_lines, read_trip_files

    return read_trip_files(spark, folder), read_trip_file_lines(spark, folder)


def csv_folder_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Typed trip rows of the export folder's current trip files, aligned by header."""
    from cyclepulse.sources.export_folder import scan_lines

    return scan_lines(*_folder_tables(spark, folder), layout="mixed")


def csv_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines of current trip files whose field count does not match the header."""
    from cyclepulse.sources.export_folder import line_rejects

    return line_rejects(*_folder_tables(spark, folder))


def folder_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every file version with trip-file, current, layout and line-count facts."""
    from cyclepulse.sources.export_folder import folder_audit

    return folder_audit(*_folder_tables(spark, folder))


def combined_trips(spark: SparkSession, folder: str) -> DataFrame:
    """The typed trips and the scanned export rows stacked by column name."""
    from cyclepulse.schema import LINE_KEY_COLUMNS, TRIP_COLUMNS
    from cyclepulse.sources.export_folder import scan_lines

    scanned = scan_lines(*_folder_tables(spark, folder))
    return read_trips(spark, folder).unionByName(scanned, allowMissingColumns=True).select(
        *TRIP_COLUMNS, *LINE_KEY_COLUMNS
    )


def clean_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips of a real folder of trip CSV files, aligned by their headers.

    The parsed rows are saved first: parsing and cleaning in one stage is more code than the
    JVM compiles.
    """
    from cyclepulse.session import ensure_checkpoint_dir
    from cyclepulse.sources.csv_folder import read_csv_folder

    ensure_checkpoint_dir(spark)
    return _clean_trips(read_csv_folder(spark, folder, layout="mixed").checkpoint())


# Jobs that write tables -----------------------------------------------------------

def analyse_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Chart series of a real folder of trip CSV files, after import, audits, cleaning and route reports."""
    from cyclepulse.plans.jobs_write import csv_folder_analysis
    from cyclepulse.session import run_folder

    return csv_folder_analysis(spark, folder, run_folder(spark, "csv_folder_analysis"))


def trip_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips saved partitioned by year and month, then read back."""
    from cyclepulse.session import run_folder
    from cyclepulse.sources.checkpoint import load_partitioned, save_partitioned

    path = run_folder(spark, "trip_checkpoint")
    save_partitioned(_clean(spark, folder), path)
    return load_partitioned(spark, path)


def trip_folder_to_clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Whole folder job: scan, audit, quarantine, reject and write the clean table."""
    from cyclepulse.plans.jobs_write import folder_to_clean_trips
    from cyclepulse.session import run_folder

    files, lines = _folder_tables(spark, folder)
    return folder_to_clean_trips(spark, files, lines, run_folder(spark, "folder_to_clean"))


def route_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Whole route job: write route measures, top routes, both reports and summaries."""
    from cyclepulse.plans import jobs_write
    from cyclepulse.session import run_folder

    return jobs_write.route_reports(spark, _clean(spark, folder), run_folder(spark, "route_reports"))


def incremental_folder_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the export folder in two runs, as its versions become available.

    The first run finds the older half of the versions, the second one all of them.
    """
    from cyclepulse.session import run_folder
    from cyclepulse.sources.incremental import FolderLoader

    files, lines = _folder_tables(spark, folder)
    loader = FolderLoader(spark, run_folder(spark, "incremental_load"))
    halfway = files.agg(F.percentile_approx("published_at", 0.5)).first()[0]
    loader.run(files.where(F.col("published_at") <= F.lit(halfway)), lines)
    loader.run(files, lines)
    return loader.table()


def route_table_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """A saved route table after two runs, as file versions become available."""
    from cyclepulse.plans.route_table import RouteTable
    from cyclepulse.session import run_folder

    files, lines = _folder_tables(spark, folder)
    table = RouteTable(spark, run_folder(spark, "route_table"))
    halfway = files.agg(F.percentile_approx("published_at", 0.5)).first()[0]
    table.refresh(files.where(F.col("published_at") <= F.lit(halfway)), lines)
    table.refresh(files, lines)
    return table.read()


def rolling_year_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Trip durations over every twelve months in a row, from summaries saved in two runs."""
    from cyclepulse.plans.summaries import DurationSummaries
    from cyclepulse.session import run_folder

    files, lines = _folder_tables(spark, folder)
    summaries = DurationSummaries(spark, run_folder(spark, "duration_summaries"))
    halfway = files.agg(F.percentile_approx("published_at", 0.5)).first()[0]
    summaries.refresh(files.where(F.col("published_at") <= F.lit(halfway)), lines)
    summaries.refresh(files, lines)
    return summaries.rolling_durations()


def file_revision_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rides that each republished trip file added, removed or changed."""
    from cyclepulse.plans import revisions
    from cyclepulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return revisions.file_revision_changes(*_folder_tables(spark, folder))


# Learning -------------------------------------------------------------------------

def conversion_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Start stations with the casual trips there that look like member trips."""
    from cyclepulse.plans import conversion
    from cyclepulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return conversion.conversion_targets(_clean(spark, folder))


def rider_type_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the rider-type model on 80% of clean trips; predict every trip."""
    from cyclepulse.plans.classifier import fit_rider_model, predict_rider_type
    from cyclepulse.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    clean = _clean(spark, folder)
    model = fit_rider_model(clean)
    return predict_rider_type(model, clean)


# Table operators applied to the trip table ---------------------------------------
#
# Each of these shows one operator of the library at work on the trips, the way the
# analyses above use it.

def select_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips projected to the columns route work needs."""
    return _clean(spark, folder).select(
        "ride_id", "rideable_type", "member_casual", "start_station_name", "end_station_name",
        "duration_s", "distance_km",
    )


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Route usage without the member measures."""
    return routes.route_usage(_measures(spark, folder)).drop("member_trips", "member_duration_s")


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per route pivoted by rider type, each column renamed by its category."""
    from cyclepulse.operators.reshape import pivot_counts
    from cyclepulse.plans.trips import with_route
    from cyclepulse.schema import RIDER_TYPES

    pivot = pivot_counts(
        with_route(_clean(spark, folder)), ["origin", "destination"], "member_casual", RIDER_TYPES
    )
    return pivot.withColumnsRenamed({r: f"{r}_trips" for r in RIDER_TYPES})


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with a known, non-negative duration, before enrichment."""
    from cyclepulse.operators.enrich import with_duration
    from cyclepulse.operators.filters import valid_rows as keep_valid

    return keep_valid(with_duration(read_trips(spark, folder)))


def drop_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips with both station names present."""
    from cyclepulse.operators.filters import drop_missing as keep_present

    return keep_present(_clean(spark, folder), "start_station_name", "end_station_name")


def same_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips that end at their start station."""
    from cyclepulse.operators.filters import same_endpoint as keep_same

    return keep_same(_clean(spark, folder), "start_station_name", "end_station_name")


def different_endpoint(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips that end at another station."""
    from cyclepulse.operators.filters import different_endpoint as keep_different

    return keep_different(_clean(spark, folder), "start_station_name", "end_station_name")


def with_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with their signed duration in seconds."""
    from cyclepulse.operators.enrich import with_duration as add

    return add(read_trips(spark, folder))


def with_weekdays(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with the weekdays of their start and end."""
    from cyclepulse.operators.enrich import with_weekdays as add

    return add(read_trips(spark, folder))


def with_calendar_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with day, month and year strings of their start."""
    from cyclepulse.operators.enrich import with_calendar_parts as add

    return add(read_trips(spark, folder))


def with_date(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with the calendar date of their start."""
    from cyclepulse.operators.enrich import with_date as add

    return add(read_trips(spark, folder))


def with_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Trips with their great-circle distance in km."""
    from cyclepulse.operators.enrich import with_distance as add

    return add(read_trips(spark, folder))


def group_count(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per route, counted as rows."""
    from pyspark.sql import functions as F

    from cyclepulse.plans.trips import with_route

    return with_route(_clean(spark, folder)).groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n")
    )


def group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total riding seconds per route."""
    from pyspark.sql import functions as F

    from cyclepulse.plans.trips import with_route

    return with_route(_clean(spark, folder)).groupBy("origin", "destination").agg(
        F.sum("duration_s").alias("duration_s")
    )


def group_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distance per route, round trips included; null when no distance is known."""
    from pyspark.sql import functions as F

    from cyclepulse.plans.trips import with_route

    return with_route(_clean(spark, folder)).groupBy("origin", "destination").agg(
        F.avg("distance_km").alias("mean_distance_km")
    )


def exact_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """The interpolated 0.8 quantile of casual score over all routes: the top-route cut."""
    from cyclepulse.operators.stats import exact_quantiles

    scores = routes.route_scores(_measures(spark, folder), "casual")
    return exact_quantiles(scores, [], "score", [0.8])


def unpivot(spark: SparkSession, folder: str) -> DataFrame:
    """Route usage melted into one (measure, value) row per route and measure."""
    from pyspark.sql import functions as F

    from cyclepulse.operators.reshape import unpivot as melt

    usage = routes.route_usage(_measures(spark, folder))
    wide = usage.select(
        "origin", "destination",
        *[F.col(c).cast("double").alias(c) for c in usage.columns if c not in ("origin", "destination")],
    )
    return melt(wide, ["origin", "destination"], "measure", "value")


def left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Top casual round trips joined to the bike mix of all riders on them."""
    from cyclepulse.operators.reshape import left_join as join_left

    measures = _measures_saved(spark, folder)
    return join_left(
        routes.top_round_trips(measures, "casual"),
        routes.round_trip_bike_mix(measures),
        ["origin", "destination"],
    )


def sort_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Casual route scores, highest first."""
    from cyclepulse.operators.reshape import sort_descending as order

    return order(routes.route_scores(_measures(spark, folder), "casual"), "score", "origin", "destination")
