"""Schemas of the two inputs and the five star tables. All fields are nullable."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable fields in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Fields of a song catalog record.
CATALOG = schema_of(
    artist_id=STRING,
    artist_latitude=DOUBLE,
    artist_location=STRING,
    artist_longitude=DOUBLE,
    artist_name=STRING,
    duration=DOUBLE,
    num_songs=LONG,
    song_id=STRING,
    title=STRING,
    year=LONG,
)

# Fields of an activity log event. `ts` and `registration` are epoch milliseconds.
LOG = schema_of(
    artist=STRING,
    auth=STRING,
    firstName=STRING,
    gender=STRING,
    itemInSession=LONG,
    lastName=STRING,
    length=DOUBLE,
    level=STRING,
    location=STRING,
    method=STRING,
    page=STRING,
    registration=DOUBLE,
    sessionId=LONG,
    song=STRING,
    status=LONG,
    ts=LONG,
    userAgent=STRING,
    userId=STRING,
)

# Output schemas of the four dimensions and the fact table.
SONGS = schema_of(
    song_id=STRING, title=STRING, artist_id=STRING, year=LONG, duration=DOUBLE
)
ARTISTS = schema_of(
    artist_id=STRING,
    artist_name=STRING,
    artist_location=STRING,
    artist_latitude=DOUBLE,
    artist_longitude=DOUBLE,
)
USERS = schema_of(
    userid=STRING, firstName=STRING, lastName=STRING, gender=STRING, level=STRING
)
TIME = schema_of(
    start_time=LONG,
    timestamp=STRING,
    hour=INT,
    day=INT,
    week=INT,
    month=INT,
    year=INT,
    weekday=INT,
)
SONGPLAYS = schema_of(
    start_time=LONG,
    month=INT,
    year=INT,
    user_id=STRING,
    level=STRING,
    song_id=STRING,
    artist_id=STRING,
    session_id=LONG,
    location=STRING,
    user_agent=STRING,
)

# The eight columns of a fact's natural key; `month` and `year` are derived from `start_time`.
FACT = StructType([field for field in SONGPLAYS if field.name not in ("month", "year")])

STAR_TABLES = {
    "songs": SONGS,
    "artists": ARTISTS,
    "users": USERS,
    "time": TIME,
    "songplays": SONGPLAYS,
}

# Star schema column name -> warehouse column name.
WAREHOUSE_COLUMN_MAPPING = {
    "userid": "user_id",
    "firstName": "first_name",
    "lastName": "last_name",
    "artist_name": "name",
    "artist_location": "location",
    "artist_latitude": "latitude",
    "artist_longitude": "longitude",
}
