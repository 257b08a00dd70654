"""synopflow: Spark jobs for weather-station observations.

Reads typed observation records and raw CSV exports, computes temperature
aggregates (monthly, daily, per department, station or region), checks
coverage and lateness, numbers and chunks exports, and keeps aggregates
current over streams of landed files with Structured Streaming.
"""

__version__ = "0.1.0"
