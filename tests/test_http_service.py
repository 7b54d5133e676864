"""Test the HTTP source with an offline mock transport. The URL and API key are dummy values."""

import io
import json
import uuid
from collections import Counter
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest

from tests.support import collect_multiset, create_df
from weighbridge.plans.extract import fetch_and_store_responses
from weighbridge.sources import http_service
from weighbridge.sources.grid import make_year_grid
from weighbridge.sources.http_service import HttpService, http_get

SERVICE_URL = "https://specs.invalid/motorcycles"
API_KEY = "made-up-key"


def scripted_transport(responses_by_make, log_dir):
    """Build a transport that returns each make's responses in order and logs requests to `log_dir`."""
    request_counts = Counter()

    def transport(url, headers, timeout_s):
        (log_dir / uuid.uuid4().hex).write_text(json.dumps([url, headers]))
        (make,) = parse_qs(urlsplit(url).query)["make"]
        request_counts[make] += 1
        return responses_by_make[make][request_counts[make] - 1]

    return transport


def test_retries_each_make_year_until_success_or_max_attempts(spark, folder, tmp_path):
    responses_by_make = {
        "A & B": [(200, "[]")],
        "Flaky": [(None, None), (200, '[{"make": "Fl'), (200, "[{}]")],
        "Down": [(200, "[NaN]"), (206, "[]"), (401, f"bad key {API_KEY}"), (200, "[]")],
    }
    log_dir = tmp_path / "requests"
    log_dir.mkdir()
    service = HttpService(
        SERVICE_URL,
        API_KEY,
        concurrency=2,
        backoff_s=0,
        transport=scripted_transport(responses_by_make, log_dir),
    )
    grid_df = make_year_grid(
        create_df(spark, [{"make": make} for make in [*responses_by_make, "Down"]]),
        [2020],
    )

    responses_df = fetch_and_store_responses(service, grid_df, folder / "answers")

    assert responses_df.count() == 3
    assert set(collect_multiset(responses_df)) == {
        ("A & B", 2020, 1, 200, "[]", True),
        ("Flaky", 2020, 3, 200, "[{}]", True),
        ("Down", 2020, 3, 401, "bad key <api key>", False),
    }
    requests = [json.loads(file.read_text()) for file in log_dir.iterdir()]
    assert Counter(url for url, _ in requests) == {
        f"{SERVICE_URL}?make=A+%26+B&year=2020": 1,
        f"{SERVICE_URL}?make=Flaky&year=2020": 3,
        f"{SERVICE_URL}?make=Down&year=2020": 3,
    }
    assert all(headers == {"X-Api-Key": API_KEY} for _, headers in requests)
    assert API_KEY not in repr(service)


def test_interrupted_extract_refetches_only_incomplete_batch(spark, folder, tmp_path):
    log_dir = tmp_path / "requests"
    outage_marker = tmp_path / "outage"
    log_dir.mkdir()
    outage_marker.touch()

    def transport(url, headers, timeout_s):
        if outage_marker.exists() and len(list(log_dir.iterdir())) >= 40:
            raise InterruptedError("stopped")
        (log_dir / uuid.uuid4().hex).touch()
        return 200, "[]"

    service = HttpService(
        SERVICE_URL, API_KEY, concurrency=1, cells_per_slice=10, transport=transport
    )
    grid_df = make_year_grid(create_df(spark, [{"make": "Acme"}]), range(1970, 2020))
    with pytest.raises(Exception, match="stopped"):
        fetch_and_store_responses(service, grid_df, folder / "answers")
    outage_marker.unlink()
    assert collect_multiset(
        fetch_and_store_responses(service, grid_df, folder / "answers"), "make", "year"
    ) == collect_multiset(grid_df)
    n_requests = len(list(log_dir.iterdir()))
    assert 50 <= n_requests < 65

    fetch_and_store_responses(service, grid_df, folder / "answers")
    assert len(list(log_dir.iterdir())) == n_requests + 50


def test_http_error_is_returned_and_api_key_is_not_forwarded_on_redirect(monkeypatch):
    def raise_http_error(request, timeout):
        assert (request.headers, list(request.unredirected_hdrs.values())) == (
            {},
            [API_KEY],
        )
        raise HTTPError(request.full_url, 429, "slow down", {}, io.BytesIO(b"busy"))

    monkeypatch.setattr(http_service.request, "urlopen", raise_http_error)
    assert http_get(SERVICE_URL, {"X-Api-Key": API_KEY}, 1) == (429, "busy")


def test_timeout_returns_no_status_or_body(monkeypatch):
    def raise_timeout(request, timeout):
        raise TimeoutError

    monkeypatch.setattr(http_service.request, "urlopen", raise_timeout)
    assert http_get(SERVICE_URL, {}, 1) == (None, None)
