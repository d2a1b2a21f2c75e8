"""Message passing that shuffles packed arrays instead of individual rows.

One Spark row per word takes several times the space of the source text. To avoid this overhead, each
task deduplicates its keys and packs those for the same receiver into a single row, called a message.
Spark groups the messages by receiver, and responses are returned in request order. More receivers
means fewer keys per message; the worst case is a regular shuffle with one row per key.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.llm.arrays import Ragged, invert_permutation, run_starts
from playmart.llm.batches import arrow_schema, to_arrow_table
from playmart.llm.payloads import pack_each, unpack_each
from playmart.sources.scratch import create_scratch_folder

MESSAGE_SCHEMA = "receiver long, sender long, topic string, payload binary, amount long"


class MessageBatch(NamedTuple):
    """A batch of message rows. `amount` can be summed without deserializing the payloads."""

    receivers: np.ndarray
    senders: np.ndarray | int
    topic: str
    payloads: pa.Array
    amount: int = 0


class ReceivedMessages(NamedTuple):
    """Messages for one receiver and topic, sorted by sender in ascending order."""

    senders: np.ndarray
    payloads: pa.Array

    def open(self) -> list[Ragged]:
        """Deserialize the payloads into ragged columns with one row per sender."""
        return unpack_each(self.payloads)

    def columns(self) -> list[np.ndarray]:
        """Return the payload columns, each concatenated across senders."""
        return [column.values for column in self.open()]

    def answer(
        self, sender: int, topic: str, indices: Ragged, *lookup_columns: np.ndarray
    ) -> MessageBatch:
        """Reply with the values of `lookup_columns` at `indices`, which has one row per requester."""
        columns = (
            Ragged(column[indices.values], indices.lengths) for column in lookup_columns
        )
        return MessageBatch(self.senders, sender, topic, pack_each(*columns))


# One receiver's messages, keyed by topic.
Inbox = dict[str, ReceivedMessages]


def keep(owner: int, topic: str, payload: bytes = b"", amount: int = 0) -> MessageBatch:
    """Create a self-addressed message that carries state to a later step."""
    return MessageBatch(np.array([owner]), owner, topic, pa.array([payload]), amount)


def group_by_receiver(receivers: np.ndarray) -> tuple[np.ndarray, Ragged]:
    """Return the distinct receivers and the indices of the entries addressed to each."""
    # Downcast so that NumPy can use radix sort, which it applies to small integer types.
    sort_keys = receivers.astype(np.min_scalar_type(receivers.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts = np.flatnonzero(run_starts(sort_keys[order]))
    return receivers[order[starts]], Ragged(order, np.diff(starts, append=len(order)))


def scatter(
    sender: int, topic: str, receivers: np.ndarray, *columns: np.ndarray
) -> MessageBatch:
    """Partition the columns by receiver and pack one message for each."""
    unique_receivers, indices = group_by_receiver(receivers)
    grouped_columns = (
        Ragged(column[indices.values], indices.lengths) for column in columns
    )
    return MessageBatch(unique_receivers, sender, topic, pack_each(*grouped_columns))


def gather(responses: ReceivedMessages, receivers: np.ndarray) -> list[np.ndarray]:
    """Return the responses to a `scatter` in the original entry order."""
    positions = reply_positions(receivers)
    return [column[positions] for column in responses.columns()]


def reply_positions(receivers: np.ndarray) -> np.ndarray:
    """Return each entry's index in the concatenated responses."""
    return invert_permutation(group_by_receiver(receivers)[1].values)


def process_messages(
    parcels: DataFrame,
    handler: Callable[[int, Inbox], Iterable[Sequence]],
    schema: str,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Group messages by receiver and apply `handler` to each group to produce `schema`'s columns.

    Pass a table from `materialize_messages` as `beside` to cogroup it without shuffling it.
    """
    output_schema = arrow_schema(schema)

    def process_group(key: tuple, *tables: pa.Table) -> pa.Table:
        inbox = defaultdict(
            lambda: ReceivedMessages(np.zeros(0, np.int64), pa.array([], pa.binary()))
        )
        rows = pa.concat_tables(tables, promote_options="default").sort_by("sender")
        for topic in rows["topic"].unique():
            messages = rows.filter(pc.equal(rows["topic"], topic))
            inbox[topic.as_py()] = ReceivedMessages(
                messages["sender"].to_numpy(), messages["payload"].combine_chunks()
            )
        return to_arrow_table(handler(key[0].as_py(), inbox), output_schema)

    grouped = parcels.groupBy("receiver")
    if beside is None:
        return grouped.applyInArrow(
            lambda key, incoming: process_group(key, incoming), schema
        )
    cogrouped = beside.groupBy("receiver").cogroup(grouped)
    return cogrouped.applyInArrow(
        lambda key, stored, incoming: process_group(key, stored, incoming), schema
    )


def relay_messages(
    parcels: DataFrame,
    handler: Callable[[int, Inbox], Iterable[MessageBatch]],
    beside: DataFrame | None = None,
) -> DataFrame:
    """Run `process_messages` with a handler that emits new messages."""
    return process_messages(
        parcels, lambda *args: to_columns(*handler(*args)), MESSAGE_SCHEMA, beside
    )


def to_columns(*parcels: MessageBatch) -> Iterable[pa.Array]:
    """Convert message batches to Arrow columns matching `MESSAGE_SCHEMA`."""
    return map(pa.concat_arrays, zip(*map(_batch_to_columns, parcels)))


def materialize_messages(parcels: DataFrame) -> DataFrame:
    """Write messages to a scratch table bucketed by receiver and return that table."""
    spark = parcels.sparkSession
    num_buckets = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )
    table_name = f"playmart_parcels_{uuid.uuid4().hex}"
    writer = parcels.write.bucketBy(num_buckets, "receiver").option(
        "parquet.enable.dictionary", False
    )
    path = create_scratch_folder(spark, "parcels").path
    writer.saveAsTable(table_name, "parquet", path=path, compression="none")
    # Spark reads bucketing metadata only from the catalog, but a DataFrame retains it once created.
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def filter_by_topic(parcels: DataFrame, *topics: str) -> DataFrame:
    """Return the messages whose topic is in `topics`."""
    return parcels.where(col("topic").isin(*topics))


def sum_amounts_by_topic(parcels: DataFrame) -> dict[str, int]:
    """Return the sum of `amount` per topic, defaulting to 0 for topics with no messages."""
    return defaultdict(
        int, map(tuple, parcels.groupBy("topic").sum("amount").collect())
    )


def _batch_to_columns(parcels: MessageBatch) -> list[pa.Array]:
    num_rows = len(parcels.receivers)
    receivers, senders, amount = (
        pa.array(np.full(num_rows, values, np.int64))
        for values in (parcels.receivers, parcels.senders, parcels.amount)
    )
    return [
        receivers,
        senders,
        pa.repeat(parcels.topic, num_rows),
        parcels.payloads,
        amount,
    ]
