"""Parse Hedera topic messages from a stream of API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    from_json,
    lit,
    substring_index,
)

from ledgermill.functions.times import consensus_date
from ledgermill.operators.keys import deduplicate_by_key
from ledgermill.plans.hedera.lookups import MESSAGE_BODY_SCHEMA
from ledgermill.sinks.runs import RunTable
from ledgermill.sinks.tables import read_table
from ledgermill.sinks.upsert import upsert_by_lowest_rank
from ledgermill.sources.landed import API_RESPONSES
from ledgermill.sources.responses import is_valid_response
from ledgermill.streaming.runner import FILES_PER_BATCH, run_stream
from ledgermill.workspace import output_folder

_STORED_MESSAGE_SCHEMA = """
    url string, attempt int, consensus_timestamp string, topic_id string, sequence_number bigint,
    payer_account_id string, message string
"""


def stream_hedera_messages(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert each URL's message from its lowest valid attempt, and quarantine malformed bodies."""
    folder = output_folder(spark, output, "hedera_message_stream")
    responses = API_RESPONSES.stream(spark, source, files_per_batch)
    message_responses = responses.filter(
        (col("kind") == "message") & (col("status") == 200)
    )
    quarantine = RunTable(spark, f"{folder}/quarantine", API_RESPONSES.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine.write(batch_id, batch.filter(~col("good")))
        upsert_by_lowest_rank(
            _parse_messages(batch.filter("good")),
            f"{folder}/messages",
            key="url",
            rank="attempt",
            partition="date",
            redo_path=f"{folder}/redo/{batch_id}",
        )

    run_stream(
        message_responses.withColumn("good", is_valid_response()),
        process_batch,
        folder,
        every,
        cache=True,
    )
    return read_table(spark, f"{folder}/messages", _STORED_MESSAGE_SCHEMA)


def _parse_messages(responses: DataFrame) -> DataFrame:
    # Derive the date from the URL so that all attempts for a URL go to the same partition.
    requested_date = consensus_date(substring_index("url", "/", -1))
    return (
        deduplicate_by_key(responses, ["url"], prefer="attempt")
        .withColumn("date", coalesce(requested_date, date_from_unix_date(lit(0))))
        .withColumn("body", from_json("body", MESSAGE_BODY_SCHEMA))
        .select("url", "attempt", "body.*", "date")
    )
