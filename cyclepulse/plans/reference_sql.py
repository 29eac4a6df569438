"""DuckDB SQL stating what several queries return, used to test the Spark plans.

Each constant is a complete statement over the base table ``trips`` (registered as a
view), built from the shared cleaning step. They restate the rules of the library
(duration in seconds with the fraction kept, trimmed station names, haversine with
the equatorial radius, interpolated quantiles) in another engine's SQL.
"""

from __future__ import annotations


# Cleaning shared by every statement: trips with known, non-negative duration,
# station names trimmed (empty as null), calendar parts and great-circle distance.
CLEAN_TRIPS_CTE = r"""
WITH timed AS (
    SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s
    FROM trips
),
hav AS (
    SELECT *,
        pow(sin(radians(end_lat - start_lat) / 2), 2)
          + cos(radians(start_lat)) * cos(radians(end_lat))
            * pow(sin(radians(end_lng - start_lng) / 2), 2) AS h,
        start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL
          AND end_lng IS NOT NULL AND NOT isnan(start_lat) AND NOT isnan(start_lng)
          AND NOT isnan(end_lat) AND NOT isnan(end_lng)
          AND abs(start_lat) <= 90 AND abs(end_lat) <= 90
          AND abs(start_lng) <= 360 AND abs(end_lng) <= 360 AS coords_ok
    FROM timed
    WHERE duration_s >= 0
),
clean AS (
    SELECT ride_id, rideable_type, started_at, ended_at,
        nullif(regexp_replace(start_station_name, '^\s+|\s+$', '', 'g'), '') AS start_station_name,
        start_station_id,
        nullif(regexp_replace(end_station_name, '^\s+|\s+$', '', 'g'), '') AS end_station_name,
        end_station_id, start_lat, start_lng, end_lat, end_lng, member_casual, duration_s,
        strftime(started_at, '%a') AS start_weekday,
        strftime(ended_at, '%a') AS end_weekday,
        strftime(started_at, '%d') AS start_day,
        strftime(started_at, '%m') AS start_month,
        strftime(started_at, '%Y') AS start_year,
        CAST(started_at AS DATE) AS start_date,
        CASE WHEN coords_ok
             THEN 2 * 6378.137 * asin(sqrt(CASE WHEN h > 1 THEN 1 ELSE h END)) END AS distance_km
    FROM hav
),
routes AS (
    SELECT start_station_name AS origin, end_station_name AS destination, *
    FROM clean
    WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL
),
usage AS (
    SELECT origin, destination,
        count(*) FILTER (WHERE member_casual = 'casual')::BIGINT AS casual_trips,
        count(*) FILTER (WHERE member_casual = 'member')::BIGINT AS member_trips,
        coalesce(sum(duration_s) FILTER (WHERE member_casual = 'casual'), 0)::DOUBLE AS casual_duration_s,
        coalesce(sum(duration_s) FILTER (WHERE member_casual = 'member'), 0)::DOUBLE AS member_duration_s,
        count(*) FILTER (WHERE rideable_type = 'electric_bike')::BIGINT AS electric_bike,
        count(*) FILTER (WHERE rideable_type = 'classic_bike')::BIGINT AS classic_bike,
        count(*) FILTER (WHERE rideable_type = 'docked_bike')::BIGINT AS docked_bike,
        avg(distance_km) AS mean_distance_km
    FROM routes
    GROUP BY origin, destination
)
"""


def _stats(keys: str, measure: str = "duration_s", where: str = "") -> str:
    return (
        CLEAN_TRIPS_CTE
        + f"""
SELECT {keys}, count(*)::BIGINT AS n, avg({measure}) AS mean, max({measure}) AS max,
    min({measure}) AS min, stddev_samp({measure}) AS sd,
    quantile_cont({measure}, 0.5) AS median
FROM clean {where}
GROUP BY {keys}
"""
    )


def _top(rider: str, kind: str = "") -> str:
    cond = {"": "", "round": "AND origin = destination", "one_way": "AND origin <> destination"}[kind]
    return (
        CLEAN_TRIPS_CTE
        + f""",
scores AS (
    SELECT origin, destination, {rider}_trips, {rider}_duration_s,
        {rider}_trips::DOUBLE * {rider}_duration_s AS score
    FROM usage
)
SELECT * FROM scores
WHERE score >= (SELECT quantile_cont(score, 0.8) FROM scores) {cond}
"""
    )


def _target_report(rider: str) -> str:
    return (
        CLEAN_TRIPS_CTE
        + f""",
scores AS (
    SELECT *, {rider}_trips::DOUBLE * {rider}_duration_s AS score FROM usage
)
SELECT origin, destination, {rider}_trips, {rider}_duration_s, score,
    electric_bike, classic_bike, docked_bike, mean_distance_km
FROM scores
WHERE score >= (SELECT quantile_cont(score, 0.8) FROM scores) AND origin <> destination
"""
    )


DURATION_BY_RIDER_SQL = _stats("member_casual")
DURATION_BY_WEEKDAY_SQL = _stats("start_weekday, member_casual")
DURATION_BY_BIKE_SQL = _stats("rideable_type, member_casual")
DURATION_BY_MONTH_SQL = _stats("start_month, member_casual")
DURATION_BY_YEAR_MONTH_SQL = _stats("start_year, start_month, member_casual")
DISTANCE_BY_BIKE_SQL = _stats(
    "rideable_type, member_casual", "distance_km", "WHERE distance_km IS NOT NULL"
)
WEEKEND_DURATION_BY_RIDER_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT CASE WHEN dayofweek(started_at) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
    member_casual, count(*)::BIGINT AS n, avg(duration_s) AS mean, max(duration_s) AS max,
    min(duration_s) AS min, stddev_samp(duration_s) AS sd, quantile_cont(duration_s, 0.5) AS median
FROM clean
GROUP BY ALL
"""
)
DAILY_TRIPS_BY_RIDER_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT start_date, member_casual, count(*)::BIGINT AS n, avg(duration_s) AS mean_duration_s
FROM clean GROUP BY ALL
"""
)
INVALID_TRIPS_SQL = """
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_s
FROM trips
WHERE ended_at IS NULL OR started_at IS NULL OR ended_at < started_at
"""
CLEAN_TRIPS_SQL = CLEAN_TRIPS_CTE + "SELECT * FROM clean"
DUPLICATE_ROWS_SQL = """
SELECT count(*)::BIGINT AS n_rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM trips))::BIGINT AS n_distinct,
    (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM trips)))::BIGINT AS n_duplicate
FROM trips
"""
ROUTE_USAGE_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT origin, destination, casual_trips, member_trips, casual_duration_s, member_duration_s
FROM usage
"""
)
ROUTE_TRIP_COUNTS_SQL = CLEAN_TRIPS_CTE + "SELECT origin, destination, casual_trips, member_trips FROM usage"
ROUTE_DURATIONS_SQL = (
    CLEAN_TRIPS_CTE + "SELECT origin, destination, casual_duration_s, member_duration_s FROM usage"
)
ROUTE_DISTANCE_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT origin, destination, avg(distance_km) AS mean_distance_km
FROM routes
WHERE origin <> destination AND distance_km IS NOT NULL
GROUP BY ALL
"""
)
ROUND_TRIP_BIKE_MIX_SQL = (
    CLEAN_TRIPS_CTE
    + "SELECT origin, destination, electric_bike, classic_bike, docked_bike FROM usage WHERE origin = destination"
)
ONE_WAY_BIKE_MIX_SQL = (
    CLEAN_TRIPS_CTE
    + "SELECT origin, destination, electric_bike, classic_bike, docked_bike FROM usage WHERE origin <> destination"
)
ONE_WAY_REPORT_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT origin, destination, electric_bike, classic_bike, docked_bike, mean_distance_km
FROM usage WHERE origin <> destination
"""
)
CASUAL_ROUTE_SCORES_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT origin, destination, casual_trips, casual_duration_s,
    casual_trips::DOUBLE * casual_duration_s AS score
FROM usage
"""
)
MEMBER_ROUTE_SCORES_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT origin, destination, member_trips, member_duration_s,
    member_trips::DOUBLE * member_duration_s AS score
FROM usage
"""
)
TOP_CASUAL_ROUTES_SQL = _top("casual")
TOP_MEMBER_ROUTES_SQL = _top("member")
TOP_CASUAL_ROUND_TRIPS_SQL = _top("casual", "round")
TOP_CASUAL_ONE_WAYS_SQL = _top("casual", "one_way")
TOP_MEMBER_ROUND_TRIPS_SQL = _top("member", "round")
TOP_MEMBER_ONE_WAYS_SQL = _top("member", "one_way")
CASUAL_ONE_WAY_REPORT_SQL = _target_report("casual")
MEMBER_ONE_WAY_REPORT_SQL = _target_report("member")
ROUTE_DURATION_STATS_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT origin, destination, member_casual, count(*)::BIGINT AS n, avg(duration_s) AS mean,
    max(duration_s) AS max, min(duration_s) AS min, stddev_samp(duration_s) AS sd,
    quantile_cont(duration_s, 0.5) AS median
FROM routes
GROUP BY origin, destination, member_casual
"""
)
STATION_DEPARTURES_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT start_station_name AS origin,
    count(*) FILTER (WHERE member_casual = 'casual')::BIGINT AS casual_trips,
    count(*) FILTER (WHERE member_casual = 'member')::BIGINT AS member_trips,
    count(*) FILTER (WHERE member_casual IN ('casual', 'member'))::BIGINT AS total_trips
FROM clean WHERE start_station_name IS NOT NULL
GROUP BY 1
"""
)
STATION_ARRIVALS_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT end_station_name AS destination,
    count(*) FILTER (WHERE member_casual = 'casual')::BIGINT AS casual_trips,
    count(*) FILTER (WHERE member_casual = 'member')::BIGINT AS member_trips,
    count(*) FILTER (WHERE member_casual IN ('casual', 'member'))::BIGINT AS total_trips
FROM clean WHERE end_station_name IS NOT NULL
GROUP BY 1
"""
)
STATION_DAILY_BALANCE_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT station, date, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
    (sum(dep) - sum(arr))::BIGINT AS net_departures
FROM (
    SELECT start_station_name AS station, start_date AS date, 1 AS dep, 0 AS arr FROM clean
    UNION ALL
    SELECT end_station_name, CAST(ended_at AS DATE), 0, 1 FROM clean
)
WHERE station IS NOT NULL
GROUP BY ALL
"""
)
HOURLY_PROFILE_BY_RIDER_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT hour(started_at)::INT AS start_hour,
    CASE WHEN dayofweek(started_at) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_kind,
    member_casual, count(*)::BIGINT AS n, avg(duration_s) AS mean_duration_s
FROM clean GROUP BY ALL
"""
)
ROUND_TRIP_SHARE_BY_RIDER_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT member_casual,
    count(*) FILTER (WHERE start_station_name IS NOT NULL AND end_station_name IS NOT NULL)::BIGINT AS n_named,
    count(*) FILTER (WHERE start_station_name = end_station_name)::BIGINT AS n_round,
    CASE WHEN n_named > 0 THEN n_round / n_named END AS round_share
FROM clean GROUP BY 1
"""
)
ROUTE_USAGE_BY_MONTH_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT origin, destination, start_month,
    count(*) FILTER (WHERE member_casual = 'casual')::BIGINT AS casual_trips,
    count(*) FILTER (WHERE member_casual = 'member')::BIGINT AS member_trips
FROM routes GROUP BY ALL
"""
)
DURATION_QUANTILES_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT member_casual, unnest(ps)::DOUBLE AS p, unnest(qs)::DOUBLE AS quantile
FROM (
    SELECT member_casual, [0.25, 0.5, 0.75, 0.8, 0.9, 0.99] AS ps,
        quantile_cont(duration_s, [0.25, 0.5, 0.75, 0.8, 0.9, 0.99]) AS qs
    FROM clean GROUP BY 1
)
"""
)

ROUTE_TRIPS_SQL = CLEAN_TRIPS_CTE + "SELECT origin, destination, count(*)::BIGINT AS n FROM routes GROUP BY ALL"
ROUTE_SECONDS_SQL = (
    CLEAN_TRIPS_CTE + "SELECT origin, destination, sum(duration_s) AS duration_s FROM routes GROUP BY ALL"
)
ROUTE_MEAN_DISTANCE_SQL = (
    CLEAN_TRIPS_CTE
    + "SELECT origin, destination, avg(distance_km) AS mean_distance_km FROM routes GROUP BY ALL"
)
CASUAL_SCORE_CUT_SQL = (
    CLEAN_TRIPS_CTE
    + """
SELECT 0.8::DOUBLE AS p, quantile_cont(casual_trips::DOUBLE * casual_duration_s, 0.8) AS quantile
FROM usage
"""
)

# Null count per trip column, listing only columns with a null.
_TRIP_COLUMNS = [
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name",
    "start_station_id", "end_station_name", "end_station_id", "start_lat", "start_lng",
    "end_lat", "end_lng", "member_casual",
]
NULL_COUNTS_SQL = (
    "SELECT column_name, n_null FROM (\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null FROM trips"
        for c in _TRIP_COLUMNS
    )
    + "\n) WHERE n_null > 0"
)
CONFLICTING_RIDE_IDS_SQL = """
SELECT ride_id, sum(c)::BIGINT AS n_rows, count(*)::BIGINT AS n_versions
FROM (SELECT *, count(*) AS c FROM trips GROUP BY ALL)
GROUP BY ride_id
HAVING count(*) >= 2
"""

# Query name -> statement, for the queries above.
REFERENCE_SQL = {
    "clean_trips": CLEAN_TRIPS_SQL,
    "invalid_rows": INVALID_TRIPS_SQL,
    "duplicate_rows": DUPLICATE_ROWS_SQL,
    "duration_by_rider": DURATION_BY_RIDER_SQL,
    "duration_by_weekday": DURATION_BY_WEEKDAY_SQL,
    "duration_by_bike": DURATION_BY_BIKE_SQL,
    "duration_by_month": DURATION_BY_MONTH_SQL,
    "duration_by_year_month": DURATION_BY_YEAR_MONTH_SQL,
    "distance_by_bike": DISTANCE_BY_BIKE_SQL,
    "weekend_duration_by_rider": WEEKEND_DURATION_BY_RIDER_SQL,
    "daily_trips_by_rider": DAILY_TRIPS_BY_RIDER_SQL,
    "duration_quantiles": DURATION_QUANTILES_SQL,
    "round_trip_share_by_rider": ROUND_TRIP_SHARE_BY_RIDER_SQL,
    "station_departures": STATION_DEPARTURES_SQL,
    "station_arrivals": STATION_ARRIVALS_SQL,
    "hourly_profile_by_rider": HOURLY_PROFILE_BY_RIDER_SQL,
    "station_daily_balance": STATION_DAILY_BALANCE_SQL,
    "route_usage": ROUTE_USAGE_SQL,
    "route_trip_counts": ROUTE_TRIP_COUNTS_SQL,
    "route_durations": ROUTE_DURATIONS_SQL,
    "route_usage_by_month": ROUTE_USAGE_BY_MONTH_SQL,
    "route_distance": ROUTE_DISTANCE_SQL,
    "round_trip_bike_mix": ROUND_TRIP_BIKE_MIX_SQL,
    "one_way_bike_mix": ONE_WAY_BIKE_MIX_SQL,
    "one_way_report": ONE_WAY_REPORT_SQL,
    "casual_one_way_report": CASUAL_ONE_WAY_REPORT_SQL,
    "member_one_way_report": MEMBER_ONE_WAY_REPORT_SQL,
    "route_duration_stats": ROUTE_DURATION_STATS_SQL,
    "casual_route_scores": CASUAL_ROUTE_SCORES_SQL,
    "member_route_scores": MEMBER_ROUTE_SCORES_SQL,
    "top_casual_routes": TOP_CASUAL_ROUTES_SQL,
    "top_member_routes": TOP_MEMBER_ROUTES_SQL,
    "top_casual_round_trips": TOP_CASUAL_ROUND_TRIPS_SQL,
    "top_casual_one_ways": TOP_CASUAL_ONE_WAYS_SQL,
    "top_member_round_trips": TOP_MEMBER_ROUND_TRIPS_SQL,
    "top_member_one_ways": TOP_MEMBER_ONE_WAYS_SQL,
    "null_counts": NULL_COUNTS_SQL,
    "conflicting_ride_ids": CONFLICTING_RIDE_IDS_SQL,
    "group_count": ROUTE_TRIPS_SQL,
    "group_sum": ROUTE_SECONDS_SQL,
    "group_mean": ROUTE_MEAN_DISTANCE_SQL,
    "exact_quantile": CASUAL_SCORE_CUT_SQL,
}
