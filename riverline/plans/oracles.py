"""Reference SQL (DuckDB) of the queries whose result plain SQL can state,
keyed by query name; each constant lives beside its query's code.

The delimited feed has none: DuckDB repairs invalid UTF-8 differently from
the standard replacement Spark applies (it can swallow the byte after an
invalid lead byte), which moves the frame cut on long lines."""

from riverline.plans.json_feed import LATEST_STATION_RECORDS_SQL

ORACLE_SQL = {
    "changelog_latest_level_stations": LATEST_STATION_RECORDS_SQL,
}
