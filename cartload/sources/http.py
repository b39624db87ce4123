"""Fetch order payloads on the executors, one request per row of an endpoint table."""

import json
import logging
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime
from email.message import Message
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from cartload.operators.payloads import FIRST_ERROR_STATUS, MAX_NESTING
from cartload.schemas import RESPONSE

ATTEMPT_SCHEMA = StructType([*RESPONSE, StructField("usable", BooleanType())])

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Answer(NamedTuple):
    """The result of one attempt. A null status means no response was received in time."""

    http_status: int | None
    body: str | None
    response_id: int | None = None


# Takes an endpoint row, the attempt number and a timeout in seconds. Returns None if the
# attempt cannot be made, which ends the request without further retries.
Transport = Callable[[Mapping[str, Any], int, float], Answer | None]


def http_get(endpoint: Mapping[str, Any], attempt: int, timeout: float) -> Answer:
    """Send an HTTP GET to the endpoint's ``url``. This is the transport for a live service."""
    if not endpoint["url"].lower().startswith(("http://", "https://")):
        raise urllib.error.URLError("only http and https endpoints are fetched")
    headers = {"Accept": "application/json"}
    if attempt > 1:
        headers["Cache-Control"] = "no-cache"
    request = urllib.request.Request(endpoint["url"], headers=headers)
    try:
        response = urllib.request.urlopen(request, timeout=timeout)
    except urllib.error.HTTPError as error_response:
        response = error_response
    with response:
        return Answer(response.status, _decode(response.read(), response.headers))


def _decode(body: bytes, headers: Mapping[str, str]) -> str:
    """Decode using the byte order mark, declared charset or JSON's default UTF-8, in that order.

    If decoding fails, fall back to Latin-1, which preserves every byte for the archive.
    """
    message = Message()
    message["Content-Type"] = headers.get("Content-Type", "")
    detected = json.detect_encoding(body)
    declared = (
        message.get_content_charset(detected) if detected == "utf-8" else detected
    )
    for encoding in (declared, detected):
        with suppress(LookupError, UnicodeError):
            return body.decode(encoding)
    return body.decode("latin-1")


@dataclass(frozen=True)
class Fetcher:
    """Fetches endpoints with configurable timeouts, retries and concurrency.

    Attributes:
        timeout: Timeout per attempt, in seconds.
        max_tries: Maximum attempts per request. Retries stop at the first usable response.
        pause: Seconds to wait before a retry, so that a busy service can recover.
        connections: Maximum concurrent requests per task.
    """

    transport: Transport = http_get
    timeout: float = 10.0
    max_tries: int = 2
    pause: float = 1.0
    connections: int = 8

    def fetch(self, endpoints: DataFrame) -> DataFrame:
        """Return one row per attempt for each endpoint, which must have ``batch_id`` and ``url``.

        Every action on the result resends the requests, so materialize it first. The partition
        count of ``endpoints`` determines how many tasks call the service.
        """
        arrow_schema = to_arrow_schema(ATTEMPT_SCHEMA)

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Response bodies are large, so fetch in small chunks to limit memory use.
            chunk_size = 4 * self.connections
            with ThreadPoolExecutor(self.connections) as pool:
                for batch in batches:
                    for start in range(0, batch.num_rows, chunk_size):
                        results = pool.map(
                            self._request, batch.slice(start, chunk_size).to_pylist()
                        )
                        attempts = [attempt for result in results for attempt in result]
                        yield pa.RecordBatch.from_pylist(attempts, arrow_schema)

        response_id = F.coalesce(
            "response_id", F.xxhash64("batch_id", "url", "attempt")
        )
        return endpoints.mapInArrow(fetch_partition, ATTEMPT_SCHEMA).withColumn(
            "response_id", response_id
        )

    def _request(self, endpoint: Mapping[str, Any]) -> list[dict]:
        attempts = []
        for attempt in range(1, self.max_tries + 1):
            if attempt > 1:
                time.sleep(self.pause)
            try:
                response = self.transport(endpoint, attempt, self.timeout)
            except Exception as error:
                # A transport error fails only this attempt, not the task's other requests.
                logging.getLogger(__name__).warning(
                    "no answer from %s: %r", endpoint["url"], error
                )
                response = Answer(None, None)
            if response is None:
                break
            usable = is_usable(response)
            attempts.append(
                {
                    **response._asdict(),
                    "batch_id": endpoint["batch_id"],
                    "url": endpoint["url"],
                    "attempt": attempt,
                    "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                    "usable": usable,
                }
            )
            if usable:
                break
        return attempts


def is_usable(response: Answer) -> bool:
    """Check for an ingestible ``orders`` array. Integers stay as strings to allow any length."""
    if (
        response.http_status is None
        or response.http_status >= FIRST_ERROR_STATUS
        or not response.body
    ):
        return False
    try:
        payload = json.loads(
            response.body, parse_int=str, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return False
    has_orders = isinstance(payload, dict) and isinstance(payload.get("orders"), list)
    return has_orders and _nesting_depth(payload) <= MAX_NESTING


def _nesting_depth(payload: dict) -> int:
    depth, containers = 0, [payload]
    while containers:
        children = (
            node.values() if isinstance(node, dict) else node for node in containers
        )
        containers = [
            value
            for values in children
            for value in values
            if isinstance(value, dict | list)
        ]
        depth += 1
    return depth


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
