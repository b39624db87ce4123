"""Batch ID helpers. IDs encode the run's start time, so string order is chronological."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_BATCH_ID_PATTERN = r"([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})"


def new_batch_id() -> str:
    """The id of a run that starts now, such as ``20250131_020000``."""
    return datetime.now(UTC).strftime("%Y%m%d_%H%M%S")


def extract_batch_id(text: Column) -> Column:
    """Return the first batch ID in ``text``, or null if there is none."""
    return F.regexp_substr(text, F.lit(_BATCH_ID_PATTERN))


def parse_batch_timestamp(text: Column) -> Column:
    """Parse the batch ID in ``text`` as a timestamp, returning null if missing or invalid."""
    timestamp_str = F.regexp_replace(
        extract_batch_id(text), _BATCH_ID_PATTERN, "$1-$2-$3 $4:$5:$6"
    )
    return timestamp_str.try_cast("timestamp_ntz")
