"""Ad hoc SQL over the input feeds and the star schema."""

from collections.abc import Mapping
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from playmart.plans.jobs import JobOptions
from playmart.plans.star import build_star
from playmart.sources.feeds import read_feed

# Play counts by artist location. An artist can have several rows in `artists`, so locations are
# deduplicated first. Plays are pre-aggregated by artist and listener so that a very popular artist
# does not skew the join.
PLAYS_BY_ARTIST_LOCATION_SQL = """
WITH homes AS (
    SELECT DISTINCT artist_id, artist_location FROM artists WHERE artist_location <> ''
), heard AS (
    SELECT artist_id, user_id, count(*) AS plays,
           count_if(dayofweek(date_from_unix_date(try_cast(floor(start_time / 86400000) AS INT)))
                    IN (1, 7)) AS weekend_plays
    FROM songplays
    GROUP BY artist_id, user_id
)
SELECT artist_location,
       sum(plays) AS plays,
       count(DISTINCT artist_id) AS artists,
       count(DISTINCT nullif(user_id, '')) AS listeners,
       sum(weekend_plays) AS weekend_plays
FROM heard JOIN homes USING (artist_id)
GROUP BY artist_location
"""

# Raw log traffic by page and auth status. Events are pre-aggregated by track so that a popular
# track does not skew the catalog join. If a track matches several song ids, its events are counted
# only for the first, to avoid double counting.
TRAFFIC_BY_PAGE_SQL = """
WITH traffic AS (
    SELECT page, auth, count(*) AS events, count(DISTINCT nullif(userId, '')) AS users
    FROM log_data
    GROUP BY page, auth
), tracks AS (
    SELECT page, auth, artist, song, length, count(*) AS events
    FROM log_data
    GROUP BY page, auth, artist, song, length
), listed AS (
    SELECT artist_name AS artist, title AS song, duration AS length, song_id,
           row_number() OVER (PARTITION BY artist_name, title, duration ORDER BY song_id) AS place
    FROM song_data
    WHERE artist_name IS NOT NULL AND title IS NOT NULL AND duration IS NOT NULL
    GROUP BY artist_name, title, duration, song_id
), matched AS (
    SELECT page, auth, sum(events) FILTER (WHERE place = 1) AS events,
           count(DISTINCT song_id) AS songs
    FROM tracks JOIN listed USING (artist, song, length)
    GROUP BY page, auth
)
SELECT traffic.*, coalesce(matched.events, 0) AS matched_events, coalesce(songs, 0) AS songs
FROM traffic
LEFT JOIN matched ON traffic.page <=> matched.page AND traffic.auth <=> matched.auth
"""

# Temp views are session-scoped, so registering and resolving them is serialized across threads.
_VIEW_REGISTRATION_LOCK = Lock()


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register each table as a temp view, replacing any existing view with the same name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def query_star(log: DataFrame, catalog: DataFrame, sql: str) -> DataFrame:
    """Run `sql` against `song_data`, `log_data` and the five tables built from them."""
    tables = {
        "song_data": catalog,
        "log_data": log,
        **build_star(log, catalog).tables(),
    }
    return _run_sql(log.sparkSession, tables, sql)


def query_feeds(
    spark: SparkSession, input_root: str, sql: str, options: JobOptions = JobOptions()
) -> DataFrame:
    """Run `sql` directly against the JSON feeds, registered as `song_data` and `log_data`."""
    feeds = {"song_data": options.catalog_feed, "log_data": options.log_feed}
    tables = {name: read_feed(spark, input_root, feed) for name, feed in feeds.items()}
    return _run_sql(spark, tables, sql)


def _run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], sql: str
) -> DataFrame:
    with _VIEW_REGISTRATION_LOCK:
        register_views(tables)
        return spark.sql(sql)
