"""Rate-limited HTTP requests from the executors to the school site and the geocoders.

Requests are split into partitions, no more than the cluster can process concurrently, and each task is limited to its
share of the service's rate. The limit therefore holds across the cluster, regardless of its size. A rerun task
repeats its requests, so speculative execution should be disabled for these jobs.
"""

from __future__ import annotations

import http.client
import json
import math
import threading
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meritatlas.functions.geocoders import PRIMARY, Geocoder
from meritatlas.sources.tables import SCHEMAS

USER_AGENT = "meritatlas"
MAX_LANES = 1_000
MAX_REDIRECTS = 10
REDIRECT_STATUSES = (301, 302, 303, 307, 308)
# Maps an HTTP or response body status to the status of a failed call. Any other failure is an ERROR.
FAILURE_STATUSES = {
    **dict.fromkeys([429, "OVER_QUERY_LIMIT"], "THROTTLED"),
    **dict.fromkeys([401, 403, "REQUEST_DENIED"], "REFUSED"),
}


class HttpResponse(NamedTuple):
    """An HTTP response with any status code."""

    status: int
    body: str = ""
    location: str | None = None


def http_get(url: str, timeout_s: float) -> HttpResponse:
    """Send a GET request without following redirects and decode the body as UTF-8."""
    opener = urllib.request.OpenerDirector()
    for handler in ("ProxyHandler", "HTTPHandler", "HTTPSHandler", "UnknownHandler"):
        opener.add_handler(getattr(urllib.request, handler)())
    try:
        with opener.open(
            urllib.request.Request(url, headers={"User-Agent": USER_AGENT}),
            timeout=timeout_s,
        ) as response:
            return HttpResponse(
                response.status,
                response.read().decode("utf-8", "replace"),
                response.headers.get("Location"),
            )
    except urllib.error.URLError as error:
        raise (
            error.reason if isinstance(error.reason, TimeoutError) else error
        ) from None


@dataclass(frozen=True)
class Service:
    """Web service settings. ``url`` has a ``{}`` placeholder for the school ID or query and may contain an API key."""

    url: str = field(repr=False)
    requests_per_second: float
    timeout_s: float = 10.0
    get: Callable[[str, float], HttpResponse] = http_get
    usual_reply_s: float = 0.5

    def __post_init__(self) -> None:
        if "{}" not in self.url or self.requests_per_second <= 0:
            raise ValueError("A service needs a URL with {} in it and a positive rate")

    @property
    def open_requests(self) -> int:
        """The number of concurrent requests needed to reach the target rate."""
        return math.ceil(self.requests_per_second * self.usual_reply_s)

    def url_for(self, value: str) -> str:
        """Build the request URL for a school ID or query."""
        return self.url.replace("{}", urllib.parse.quote(value, safe=""))


class HttpExchange(NamedTuple):
    """A request with its response or error. IDs are unique across partitions and increase over time."""

    id: int
    url: str
    sent_micros: int
    lane: int
    elapsed_ms: int | None = None
    reply: HttpResponse | None = None
    error: Exception | None = None

    @property
    def target(self) -> str | None:
        """The redirect target URL, if any."""
        if (
            self.reply
            and self.reply.status in REDIRECT_STATUSES
            and self.reply.location
        ):
            return urllib.parse.urljoin(self.url, self.reply.location)
        return None


class RateLimitedClient:
    """A thread-safe HTTP client that spaces one task's requests evenly."""

    def __init__(
        self, service: Service, partition_id: int, num_partitions: int
    ) -> None:
        self.service = service
        self.number = partition_id
        self.interval_s = num_partitions / service.requests_per_second
        # Delay the first request too, since a previous batch or task may have just finished.
        self.next_turn = (
            time.monotonic()
            + self.interval_s
            + partition_id / service.requests_per_second
        )
        self.last_micros = 0
        self.lock = threading.Lock()

    def send(self, url: str) -> HttpExchange:
        """Request the URL once the rate limit allows. The preceding microsecond is reserved for ``follow``."""
        with self.lock:
            time.sleep(max(0.0, self.next_turn - time.monotonic()))
            start_time = time.monotonic()
            self.next_turn = start_time + self.interval_s
            self.last_micros = max(time.time_ns() // 1_000, self.last_micros + 2)
            exchange = HttpExchange(
                self.last_micros * MAX_LANES + self.number,
                url,
                self.last_micros,
                self.number,
            )
        try:
            response = self.service.get(url, self.service.timeout_s)
        except (OSError, ValueError, http.client.HTTPException) as error:
            return exchange._replace(error=error)
        elapsed_ms = round((time.monotonic() - start_time) * 1_000)
        if response.status == http.client.TOO_MANY_REQUESTS:
            with self.lock:
                self.next_turn += self.interval_s
        return exchange._replace(elapsed_ms=elapsed_ms, reply=response)

    def follow(self, url: str) -> list[HttpExchange]:
        """Request the URL, following redirects. Return each hop, preceded by an end-to-end exchange if redirected."""
        hops = [self.send(url)]
        while hops[-1].target and len(hops) <= MAX_REDIRECTS:
            hops.append(self.send(hops[-1].target))
        end_to_end = hops[-1]._replace(
            id=hops[0].id - MAX_LANES, url=url, sent_micros=hops[0].sent_micros - 1
        )
        return [end_to_end, *hops] if len(hops) > 1 else hops


def fetch_pages(schools: DataFrame, service: Service) -> DataFrame:
    """Fetch the page for each ``school_id`` as ``school_pages`` rows. Every action on the result repeats the requests.

    Each redirect hop produces a row, and the final page is also attributed to the originally requested school.
    """

    def fetch_page(client: RateLimitedClient, school_id: str) -> Iterator[dict]:
        for exchange in client.follow(service.url_for(school_id)):
            row = {
                "fetch_id": exchange.id,
                "url": exchange.url,
                "fetched_at": exchange.sent_micros,
                "worker_id": exchange.lane,
            }
            if exchange.reply:
                row |= {"status": exchange.reply.status, "html": exchange.reply.body}
            yield row | {
                "elapsed_ms": exchange.elapsed_ms,
                "redirect_url": exchange.target,
            }

    return _map_with_rate_limit(
        schools.select("school_id"), service, fetch_page, SCHEMAS["school_pages"]
    )


def call_geocoder(
    queries: DataFrame, service: Service, geocoder: Geocoder
) -> DataFrame:
    """Geocode each ``query_text``, retrying until it matches or reaches the attempt limit.

    Returns one ``geocoder_calls`` row per attempt. Every action on the result repeats the requests.
    """

    def geocode_with_retries(client: RateLimitedClient, query: str) -> Iterator[dict]:
        for _ in range(geocoder.attempts):
            exchange = client.send(service.url_for(query))
            result = _parse_geocoder_response(exchange, geocoder)
            yield result | {
                "call_id": exchange.id,
                "provider": geocoder.name,
                "query_text": query,
                "requested_at": exchange.sent_micros,
                "worker_id": exchange.lane,
                "elapsed_ms": exchange.elapsed_ms,
            }
            if result["status"] == "OK":
                return

    return _map_with_rate_limit(
        queries.select("query_text"),
        service,
        geocode_with_retries,
        SCHEMAS["geocoder_calls"],
    )


def _map_with_rate_limit(
    df: DataFrame,
    service: Service,
    handler: Callable[[RateLimitedClient, str], Iterator[dict]],
    schema_ddl: str,
) -> DataFrame:
    """Flat-map ``handler`` over a single string column, using one rate-limited client per partition."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)
    num_partitions = min(
        service.open_requests,
        df.sparkSession.sparkContext.defaultParallelism,
        MAX_LANES,
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        client = RateLimitedClient(
            service, TaskContext.get().partitionId(), num_partitions
        )
        with ThreadPoolExecutor(
            math.ceil(service.open_requests / num_partitions)
        ) as pool:
            for batch in batches:
                for rows in pool.map(
                    lambda value: list(handler(client, value)),
                    batch.column(0).to_pylist(),
                ):
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return df.repartition(num_partitions).mapInArrow(process_partition, schema)


def _parse_geocoder_response(exchange: HttpExchange, geocoder: Geocoder) -> dict:
    """Extract the ``status`` and matches from a geocoder call."""
    if exchange.reply is None:
        return {
            "status": "TIMEOUT" if isinstance(exchange.error, TimeoutError) else "ERROR"
        }
    if exchange.reply.status != http.client.OK:
        return {"status": FAILURE_STATUSES.get(exchange.reply.status, "ERROR")}
    try:
        return (
            _parse_primary_response
            if geocoder.name == PRIMARY.name
            else _parse_backup_response
        )(json.loads(exchange.reply.body))
    except (ValueError, LookupError, TypeError):
        return {"status": "ERROR"}


def _parse_primary_response(body: dict) -> dict:
    """Parse ``{"status": ..., "results": [{"geometry": {"location": {"lat": ..., "lng": ...}}}]}``."""
    if body["status"] not in ("OK", "ZERO_RESULTS"):
        return {"status": FAILURE_STATUSES.get(body["status"], "ERROR")}
    locations = (match["geometry"]["location"] for match in body["results"])
    results = [
        {"geometry": {"location": {"lat": float(loc["lat"]), "lng": float(loc["lng"])}}}
        for loc in locations
    ]
    return {"status": "OK" if results else "EMPTY", "results": results}


def _parse_backup_response(matches: list) -> dict:
    """Parse ``[{"lat": "...", "lon": "..."}]``."""
    if matches == []:
        return {"status": "EMPTY"}
    return {
        "status": "OK",
        "place": {
            "latitude": float(matches[0]["lat"]),
            "longitude": float(matches[0]["lon"]),
        },
    }
