"""A small export folder, made up for the tests, as a file listing and file lines.

File 1 is a standard monthly file with a byte-order mark, quoted names, NA tokens,
blanks, a bad timestamp, a line with an extra field and an empty line. File 2 is an
older version of file 3 (republished). File 3 reorders the columns and ends lines
with a carriage return. File 4 lacks the station ids. Files 5 and 6 are not trip data.
"""

from __future__ import annotations

from datetime import datetime

STANDARD = (
    "ride_id,rideable_type,started_at,ended_at,start_station_name,start_station_id,"
    "end_station_name,end_station_id,start_lat,start_lng,end_lat,end_lng,member_casual"
)
REORDERED = (
    "member_casual,ride_id,started_at,ended_at,rideable_type,start_lat,start_lng,end_lat,"
    "end_lng,start_station_name,start_station_id,end_station_name,end_station_id"
)
NO_IDS = (
    "ride_id,rideable_type,started_at,ended_at,start_station_name,end_station_name,"
    "start_lat,start_lng,end_lat,end_lng,member_casual"
)

FILES = [
    (1, "202401-trips.csv", datetime(2024, 2, 1)),
    (2, "202402-trips.csv", datetime(2024, 3, 1)),
    (3, "202402-trips.csv", datetime(2024, 3, 5)),
    (4, "202403-trips.csv", datetime(2024, 4, 1)),
    (5, "notes.txt", datetime(2024, 1, 1)),
    (6, "202401-trips.csv.bak", datetime(2024, 2, 2)),
]

LINES = [
    (1, 1, "﻿" + STANDARD),
    (1, 2, 'a1,classic_bike,2024-01-02 10:00:00,2024-01-02 10:10:00,"p ""q"", r",11,  Main St  ,12,41.9,-87.6,41.91,-87.61,member'),
    (1, 3, 'a2,electric_bike,2024-01-03 10:00:00.250,2024-01-03 10:05:00,NA,,"",,41.9,-87.6,NA,,casual'),
    (1, 4, "a3,classic_bike,24/06/2024 10:15,2024-01-04 10:05:00,X,1,Y,2,41.9,-87.6,41.9,-87.6,member"),
    (1, 5, "a4,classic_bike,2024-01-05 10:00:00,2024-01-05 10:05:00,X,1,Y,2,41.9,-87.6,41.9,-87.6,member,extra"),
    (1, 6, ""),
    (2, 1, REORDERED),
    (2, 2, "member,b0,2024-02-01 09:00:00,2024-02-01 09:30:00,docked_bike,41.8,-87.7,41.8,-87.7,S,5,S,5"),
    (3, 1, REORDERED + "\r"),
    (3, 2, "casual,b1,2024-02-01 09:00:00,2024-02-01 09:30:00,docked_bike,41.8,-87.7,41.8,-87.7,S,5,S,5\r"),
    (3, 3, "member,b2,2024-02-02 09:00:00,2024-02-02 09:20:00,classic_bike,41.8,-87.7,41.81,-87.71,S,5,T,6\r"),
    (4, 1, NO_IDS),
    (4, 2, '"c1","electric_bike",2024-03-01 08:00:00,2024-03-01 08:07:00,"U","V",41.7,-87.5,41.71,-87.51,"casual"'),
    (4, 3, '"c2","classic_bike",2024-03'),
    (5, 1, "Export notes."),
    (6, 1, STANDARD),
    (6, 2, "z1,classic_bike,2024-01-02 10:00:00,2024-01-02 10:10:00,A,1,B,2,41.9,-87.6,41.9,-87.6,member"),
]


def folder_tables(spark):
    files = spark.createDataFrame(FILES, "file_id bigint, file_name string, published_at timestamp_ntz")
    lines = spark.createDataFrame(LINES, "file_id bigint, line_number bigint, line string")
    return files, lines
