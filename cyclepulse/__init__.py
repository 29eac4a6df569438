"""cyclepulse: bike-share trip analytics as composable Spark DataFrame functions.

The library loads trip logs (typed tables or folders of raw CSV exports), audits and
cleans them, enriches every trip with duration, calendar and great-circle distance
columns, compares rider segments with exact statistics and ranks origin-destination
routes into round-trip and one-way reports. Analyses build lazy Spark plans; no trip
row is collected to the driver.
"""

__version__ = "0.1.0"
