"""HTTP client that calls the live specification service from the executors."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from http.client import HTTPException
from typing import Any
from urllib import request
from urllib.error import HTTPError
from urllib.parse import urlencode, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from weighbridge.shipping import ship_package
from weighbridge.sources.grid import CELL_COLUMNS
from weighbridge.sources.responses import STATUS_OK, is_successful_response
from weighbridge.sources.service import RESPONSE_SCHEMA, MAX_ATTEMPTS

API_KEY_HEADER = "X-Api-Key"

HttpResponse = tuple[int | None, str | None]
Transport = Callable[[str, Mapping[str, str], float], HttpResponse]

_HTTP_RESPONSE_SCHEMA = StructType(
    [column for column in RESPONSE_SCHEMA if column.name != "ok"]
)


def http_get(url: str, headers: Mapping[str, str], timeout_s: float) -> HttpResponse:
    """Send a GET and return (status, body), or (None, None) if no complete response arrives."""
    http_request = request.Request(url)
    for name, value in headers.items():
        # Do not forward headers on redirect, which could leak the API key to another host.
        http_request.add_unredirected_header(name, value)
    try:
        try:
            response = request.urlopen(http_request, timeout=timeout_s)
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode("utf-8", errors="replace")
    except (OSError, HTTPException):
        return None, None


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON.")


def _needs_retry(status: int | None, body: str | None) -> bool:
    if status != STATUS_OK or body is None:
        return True
    try:
        return not isinstance(
            json.loads(body, parse_constant=_reject_json_constant), list
        )
    except (ValueError, RecursionError):
        return True


@dataclass(frozen=True)
class HttpService:
    """Sends one GET per cell, with make and year as query parameters and the API key as a header.

    Attributes:
        concurrency: Number of tasks, which caps the number of concurrent requests.
        cells_per_slice: Cells fetched between checkpoints, which caps refetching after a failure.
        backoff_s: Delay in seconds before the first retry. Doubles with each subsequent retry.
        transport: Callable that sends a request. Override it to use another HTTP client.
    """

    address: str
    api_key: str = field(repr=False)
    max_tries: int = MAX_ATTEMPTS
    concurrency: int = 8
    cells_per_slice: int = 10_000
    timeout_s: float = 30.0
    backoff_s: float = 1.0
    transport: Transport = http_get

    def __post_init__(self) -> None:
        if self.max_tries < 1:
            raise ValueError("A cell needs at least one try.")

    def fetch(self, cells: DataFrame, earlier_passes: int = 0) -> DataFrame:
        ship_package(cells.sparkSession)
        requests_df = cells.select(*CELL_COLUMNS).repartition(
            self.concurrency, *CELL_COLUMNS
        )
        return requests_df.mapInArrow(self._ask_all, _HTTP_RESPONSE_SCHEMA).withColumn(
            "ok", is_successful_response()
        )

    def _ask_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(_HTTP_RESPONSE_SCHEMA)
        for batch in batches:
            for cell in batch.to_pylist():
                # Response bodies can be several megabytes, so yield each one without buffering.
                yield pa.RecordBatch.from_pylist([self._ask(cell)], schema)

    def _ask(self, cell: dict[str, Any]) -> dict[str, Any]:
        url = f"{self.address}{'&' if urlsplit(self.address).query else '?'}{urlencode(cell)}"
        for attempt in range(1, self.max_tries + 1):
            if attempt > 1:
                time.sleep(self.backoff_s * 2 ** (attempt - 2))
            status, body = self.transport(
                url, {API_KEY_HEADER: self.api_key}, self.timeout_s
            )
            if not _needs_retry(status, body):
                break
            if body and self.api_key:
                # Error pages often echo the request, so redact the API key before it is stored.
                body = body.replace(self.api_key, "<api key>")
        return {**cell, "n_tries": attempt, "status": status, "body": body}
