"""Play and listener counts grouped by arbitrary star schema attributes.

Dimensions can contain duplicate keys, so a direct join would fan out and overcount facts. Each
dimension is therefore deduplicated first, taking each attribute's minimum non-null value per key.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from playmart import schemas
from playmart.events import count_listeners
from playmart.functions import epoch
from playmart.functions.values import is_non_empty, null_if_empty
from playmart.operators.joins import lookup
from playmart.operators.ranking import top_k_rows
from playmart.plans.star import Star


class Attribute(NamedTuple):
    """A grouping attribute, defined by its source table and a column expression on that table.

    `via` is the fact table column used to derive or look up the attribute.
    """

    table: str
    via: str
    value: Callable[[], Column]


def _release_year() -> Column:
    return when(col("year") > 0, col("year"))


def _time_attribute(extract_part: Callable[[str], Column]) -> Attribute:
    return Attribute("songplays", "start_time", partial(extract_part, "start_time"))


_song_attribute = partial(Attribute, "songs", "song_id")
_artist_attribute = partial(Attribute, "artists", "artist_id")

ATTRIBUTES = {
    **{
        name: Attribute("songplays", name, partial(col, name))
        for name in schemas.FACT.names
    },
    "year": _time_attribute(epoch.utc_year),
    "month": _time_attribute(epoch.month_text),
    "week_start": _time_attribute(epoch.week_start),
    "day": _time_attribute(epoch.utc_date),
    "weekday": _time_attribute(epoch.utc_weekday),
    "hour": _time_attribute(epoch.utc_hour),
    "title": _song_attribute(lambda: col("title")),
    "release_year": _song_attribute(_release_year),
    "decade": _song_attribute(lambda: _release_year() - _release_year() % 10),
    "artist_name": _artist_attribute(lambda: null_if_empty("artist_name")),
    "artist_location": _artist_attribute(lambda: null_if_empty("artist_location")),
    "gender": Attribute("users", "user_id", lambda: col("gender")),
}


def required_fact_columns(attributes: Sequence[str]) -> list[str]:
    """Return the fact table columns needed to group by the given `ATTRIBUTES`."""
    if unknown := [name for name in attributes if name not in ATTRIBUTES]:
        raise ValueError(
            f"unknown attributes {unknown}; choose from {list(ATTRIBUTES)}"
        )
    return sorted({"user_id", *(ATTRIBUTES[name].via for name in attributes)})


def count_plays_by(
    star: Star, attributes: Sequence[str], top: int | None = None
) -> DataFrame:
    """Count plays and distinct listeners by `attributes`, optionally keeping the `top` by plays."""
    counts = (
        _count_plays_per_listener(star, attributes)
        .groupBy(*attributes)
        .agg(*_total_aggregates())
    )
    if top is None:
        return counts
    return top_k_rows(counts, [desc("plays"), *attributes], top).select(
        "position", *counts.columns
    )


def build_plays_cube(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Compute the `count_plays_by` aggregates for every subset of the attributes.

    `rolled_up` is the grouping ID: one bit is set per rolled-up attribute, with the first attribute
    as the most significant bit. It distinguishes subtotals from missing values, as both are null.
    """
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    cube = (
        _count_plays_per_listener(star, attributes)
        .cube(*attributes)
        .agg(grouping_id, *_total_aggregates())
    )
    return cube.select("rolled_up", *attributes, "plays", "listeners")


def _count_plays_per_listener(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Count plays by user and attributes, reading only the required dimensions."""

    def get_attribute_exprs(table: str) -> dict[str, Column]:
        return {
            a: ATTRIBUTES[a].value() for a in attributes if ATTRIBUTES[a].table == table
        }

    def join_dimension(
        df: DataFrame, table: str, dimension: DataFrame, join_key: str
    ) -> DataFrame:
        min_exprs = [
            F.min(expr).alias(name) for name, expr in get_attribute_exprs(table).items()
        ]
        if not min_exprs:
            return df
        return lookup(
            df, dimension.groupBy(join_key).agg(*min_exprs), [join_key], "left"
        )

    facts = star.songplays.select(*required_fact_columns(attributes)).withColumns(
        get_attribute_exprs("songplays")
    )
    facts = join_dimension(facts, "songs", star.songs, "song_id")
    facts = join_dimension(facts, "artists", star.artists, "artist_id")
    non_user_cols = [
        name
        for name in attributes
        if name not in ("user_id", *get_attribute_exprs("users"))
    ]
    counts = facts.groupBy("user_id", *non_user_cols).agg(count("*").alias("plays"))
    users = star.users.where(is_non_empty("userid")).withColumnRenamed(
        "userid", "user_id"
    )
    return join_dimension(counts, "users", users, "user_id")


def _total_aggregates() -> list[Column]:
    return [F.sum("plays").alias("plays"), count_listeners().alias("listeners")]
