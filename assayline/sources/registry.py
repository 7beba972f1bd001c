"""LEI registry lookups for instruments. Every request is persisted so results are traceable and reproducible."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone
from functools import partial
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assayline.schemas import LEI_RESPONSES_SCHEMA
from assayline.sources.folders import Folder, materialise

# Pickle the task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Fetch = Callable[[str], tuple[int, str | None]]

NO_RESPONSE_STATUS = 0  # Status recorded when a request receives no HTTP response


@dataclass(frozen=True)
class Registry:
    """An LEI registry client that caches its responses in a Parquet table.

    Attributes:
        path: Path of the table that new responses are appended to.
        fetch: Returns the HTTP status and body for one ISIN; see :func:`make_http_fetcher`.
        connections: Maximum number of concurrent requests across the cluster.
        fresh_for: Cache TTL of a successful response, after which the instrument is fetched again.
        pauses: Backoff in seconds before each attempt to fetch the instruments that still lack a fresh response.
    """

    path: str
    fetch: Fetch
    connections: int = 4
    fresh_for: timedelta = timedelta(days=30)
    pauses: tuple[float, ...] = (0, 5, 30)

    def responses_for(self, events_df: DataFrame) -> DataFrame:
        """Look up the events' instruments that have no fresh cached response, and return all saved responses.

        An instrument that fails every attempt is retried in the next run and does not fail the current one.
        """
        spark = events_df.sparkSession
        start_time = datetime.now(timezone.utc)
        read_responses = partial(
            spark.read.schema(LEI_RESPONSES_SCHEMA).parquet,
            Folder(spark, self.path).ensure(""),
        )
        is_fresh = (F.col("http_status") == 200) & (
            F.col("fetched_ts") >= F.lit(start_time - self.fresh_for)
        )

        pending_df = events_df.select("isin").distinct()
        for delay in self.pauses:
            fresh_isins_df = read_responses().filter(is_fresh).select("isin").distinct()
            pending_df = materialise(
                pending_df.join(fresh_isins_df, "isin", "left_anti"), "instruments"
            )
            if pending_df.isEmpty():
                break
            time.sleep(delay)
            self._ask(pending_df).write.mode("append").parquet(self.path)
        return read_responses()

    def _ask(self, instruments_df: DataFrame) -> DataFrame:
        responses_df = instruments_df.repartition(self.connections, "isin").mapInArrow(
            partial(_fetch_all, self.fetch),
            "isin string, fetched_ts timestamp, http_status long, response_body string",
        )
        return responses_df.selectExpr(
            "xxhash64(isin, fetched_ts) AS request_id",
            "isin",
            "fetched_ts",
            "int(http_status)",
            "response_body",
        )


def make_http_fetcher(url_template: str, timeout: float = 30) -> Fetch:
    """Return a fetcher that sends a GET request to ``url_template``, substituting the ISIN for ``{isin}``."""

    def fetch(isin: str) -> tuple[int, str | None]:
        try:
            with urlopen(
                url_template.replace("{isin}", quote(isin, safe="")), timeout=timeout
            ) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return NO_RESPONSE_STATUS, None

    return fetch


def _fetch_all(
    fetch: Fetch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        responses = [
            (datetime.now(timezone.utc), *fetch(isin))
            for isin in batch["isin"].to_pylist()
        ]
        timestamps, statuses, bodies = zip(*responses)
        columns = {
            "fetched_ts": timestamps,
            "http_status": statuses,
            "response_body": pa.array(bodies, pa.string()),
        }
        yield pa.record_batch({"isin": batch["isin"], **columns})
