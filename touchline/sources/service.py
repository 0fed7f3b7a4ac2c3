"""Call the REST API from the executors and ingest the responses into the raw tables.

No validation happens here. HTTP error responses are stored like any other body, and requests that get no response
are stored with a null body, so the validation checks and the raw tables reflect exactly what happened.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf

from touchline.feeds import FEEDS, MATCHES, RAW_LOOKUPS
from touchline.sources.responses import append_raw_responses
from touchline.sources.scratch import ScratchSpace

_TOKEN_HEADER = "X-Auth-Token"


@dataclass(frozen=True)
class Service:
    """API connection settings: base URL, auth token, timeout and maximum number of concurrent requests."""

    base_url: str
    token: str = field(repr=False)
    timeout_seconds: float = 30
    connections: int = 1

    def answer(self, requests_df: DataFrame) -> DataFrame:
        """Fetch each row's `endpoint` and add the response as a `body` column."""
        base_url = self.base_url.rstrip("/")
        token = self.token
        timeout = self.timeout_seconds

        def fetch_body(endpoint: str) -> str | None:
            request = Request(f"{base_url}/{endpoint}")
            request.add_unredirected_header(_TOKEN_HEADER, token)
            try:
                try:
                    response = urlopen(request, timeout=timeout)
                except HTTPError as error_response:
                    response = error_response
                with response:
                    return response.read().decode(errors="replace")
            except (OSError, HTTPException):
                return None

        @pandas_udf("string")
        def fetch_bodies(endpoints: pd.Series) -> pd.Series:
            return endpoints.map(fetch_body)

        return requests_df.repartition(self.connections).withColumn(
            "body", fetch_bodies.asNondeterministic()("endpoint")
        )


def ingest_competitions(
    spark: SparkSession,
    api_config: Service,
    data_dir: str,
    competitions: Sequence[str],
    run_at: datetime,
    season: int | None = None,
) -> None:
    """Ingest all four datasets for each competition as one run. Set `season` to fetch a past season's matches."""
    query_strings = {MATCHES: f"?season={season}"} if season else {}
    request_rows = [
        (
            feed.name,
            code,
            f"competitions/{code}/{feed.name}{query_strings.get(feed, '')}",
            run_at,
            season,
        )
        for code in dict.fromkeys(competitions)
        for feed in FEEDS
    ]
    requests_df = spark.createDataFrame(
        request_rows,
        "dataset string, competition_code string, endpoint string, run_at timestamp, season int",
    )
    with ScratchSpace(spark) as scratch:
        responses_df = scratch.save(api_config.answer(requests_df))
        for feed in FEEDS:
            append_raw_responses(
                responses_df.where(col("dataset") == feed.name), data_dir, feed.raw
            )


def ingest_lookups(
    spark: SparkSession,
    api_config: Service,
    data_dir: str,
    endpoints: Sequence[str],
    run_at: datetime,
) -> None:
    """Ingest responses from lookup endpoints such as 'competitions', 'competitions/<code>' and 'teams/<id>'."""
    request_rows = [(endpoint, run_at) for endpoint in dict.fromkeys(endpoints)]
    requests_df = spark.createDataFrame(
        request_rows, "endpoint string, run_at timestamp"
    )
    append_raw_responses(api_config.answer(requests_df), data_dir, RAW_LOOKUPS)
