"""Whole jobs that write their tables: from an export folder to clean trips, the route
reports, and the analysis of a folder of CSV files that does both.

Each job writes every table it produces under one output folder and reads its own
intermediate results back from storage. That cuts the lineage at the expensive step
(the CSV parse, the route aggregate), so the several consumers of it do not recompute
it, and an executor lost late in the job only costs the stage it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from cyclepulse.operators import quality
from cyclepulse.operators.stats import column_summary
from cyclepulse.plans import routes
from cyclepulse.plans.segments import segment_charts
from cyclepulse.plans.trips import clean_trips, invalid_trips
from cyclepulse.schema import CLEAN_SCHEMA, LINE_KEY_COLUMNS, TOP_ROUTE_QUANTILE, TRIP_COLUMNS
from cyclepulse.sources.checkpoint import load_partitioned, save_partitioned, save_table
from cyclepulse.sources.csv_folder import PLACE_COLUMNS, folder_lines
from cyclepulse.sources.export_folder import REJECT_FIELDS, file_lines, parsed_lines


def write_clean_trips(
    spark: SparkSession, rows: DataFrame, keys: list[str], out: str, layout: str = "mixed", names: tuple[str, ...] = ()
) -> DataFrame:
    """Parse data lines, audit and clean the trips, and write every table under ``out``.

    ``rows`` has the lines as ``file_lines`` returns them, ``keys`` says where a line comes from,
    and ``names`` are further columns that the quarantine keeps. Each line is parsed once,
    into ``lines``; everything else is read from there.
    """
    found = parsed_lines(rows, [*keys, *names], layout)
    found.write.partitionBy("is_rejected").parquet(f"{out}/lines")
    lines = spark.read.schema(found.schema).parquet(f"{out}/lines")
    scanned = lines.where("not is_rejected").select(*keys, *TRIP_COLUMNS)
    trips = scanned.select(*TRIP_COLUMNS)
    save_table(quality.table_overview(trips), f"{out}/audit/overview")
    save_table(quality.null_counts(trips), f"{out}/audit/nulls")
    save_table(quality.duplicate_rows(trips), f"{out}/audit/duplicates")
    quarantine = lines.where("is_rejected").select(*keys, *names, *[c for c, _ in REJECT_FIELDS])
    save_table(quarantine, f"{out}/quarantine")
    save_table(invalid_trips(scanned, extra=tuple(keys)), f"{out}/rejects")
    save_partitioned(clean_trips(scanned, extra=tuple(keys)), f"{out}/clean")
    schema = StructType([StructField(k, scanned.schema[k].dataType) for k in keys] + list(CLEAN_SCHEMA.fields))
    return load_partitioned(spark, f"{out}/clean", schema)


def folder_to_clean_trips(
    spark: SparkSession, files: DataFrame, lines: DataFrame, out: str, layout: str = "mixed"
) -> DataFrame:
    """Scan the current trip files, audit and clean them, write every table under ``out``.

    Written tables: ``lines`` (every data line, parsed), ``audit/overview``, ``audit/nulls``,
    ``audit/duplicates``, ``quarantine`` (lines with a wrong field count), ``rejects``
    (trips with negative or unknown duration) and ``clean`` (partitioned by start_year
    and start_month). Returns the clean table as read back.
    """
    return write_clean_trips(spark, file_lines(files, lines), LINE_KEY_COLUMNS, out.rstrip("/"), layout, ("file_name",))


def csv_folder_analysis(spark: SparkSession, folder: str, out: str, layout: str = "mixed") -> DataFrame:
    """The whole analysis of a folder of trip CSV files; every table is written under ``out``.

    The tables are those of ``folder_to_clean_trips``, with each row's file name and byte
    position, those of ``route_reports`` under ``routes``, and ``charts``, the series behind the
    rider-segment bar charts, which are returned.
    """
    out = out.rstrip("/")
    clean = write_clean_trips(spark, folder_lines(spark, folder), PLACE_COLUMNS, out, layout)
    route_reports(spark, clean, f"{out}/routes")
    charts = segment_charts(clean)
    save_table(charts, f"{out}/charts")
    return spark.read.schema(charts.schema).parquet(f"{out}/charts")


def route_reports(
    spark: SparkSession, clean: DataFrame, out: str, p: float = TOP_ROUTE_QUANTILE
) -> DataFrame:
    """Measure and score routes, cut the top routes and write both reports under ``out``.

    Written tables: ``route_measures`` (route usage, bike mix and distance of every
    route, for reuse), ``top_casual_routes``, ``top_member_routes``,
    ``round_trip_report``, ``one_way_report``, ``round_trip_summary`` and
    ``one_way_summary``. Returns both reports in one table tagged by ``report``.
    """
    out = out.rstrip("/")
    save_table(routes.route_measures(clean), f"{out}/route_measures")
    measures = spark.read.parquet(f"{out}/route_measures")
    save_table(routes.top_routes(measures, "casual", p), f"{out}/top_casual_routes")
    save_table(routes.top_routes(measures, "member", p), f"{out}/top_member_routes")
    save_table(routes.round_trip_report(measures, p), f"{out}/round_trip_report")
    save_table(routes.one_way_report(measures), f"{out}/one_way_report")
    rt = spark.read.parquet(f"{out}/round_trip_report")
    ow = spark.read.parquet(f"{out}/one_way_report")
    save_table(column_summary(rt), f"{out}/round_trip_summary")
    save_table(column_summary(ow), f"{out}/one_way_summary")
    return routes.route_reports_union(rt, ow)


def saved_route_measures(spark: SparkSession, out: str) -> DataFrame:
    """The route table that ``route_reports`` wrote under ``out``.

    Every function of ``plans.routes`` that takes route measures can go on from it, so
    routes are ranked and reported again without reading the trips.
    """
    return spark.read.parquet(f"{out.rstrip('/')}/route_measures")
