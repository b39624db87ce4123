"""Tests for HTTP fetching with stubbed transports. All endpoints are fictitious."""

import io
import urllib.error
import urllib.request
from urllib.response import addinfourl

import pytest
from cartload.sources.http import Answer, http_get
from tests.builders import rows, df_from_tuples

VALID_BODY = '{"orders": []}'


def make_endpoints_df(spark, urls):
    return df_from_tuples(
        spark, [("batch", url) for url in urls], "batch_id string, url string"
    )


def test_http_error_is_returned_as_response(monkeypatch):
    def fake_urlopen(request, timeout):
        assert (request.full_url, timeout) == ("https://orders.invalid/1", 10)
        body = io.BytesIO("später".encode())
        raise urllib.error.HTTPError(request.full_url, 503, "busy", {}, body)

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get({"url": "https://orders.invalid/1"}, 1, 10) == Answer(503, "später")


@pytest.mark.parametrize(
    ("encoding", "declared"),
    [
        ("cp850", "cp850"),
        ("latin-1", "utf-8"),
        ("utf-8-sig", "ascii"),
        ("utf-16", ""),
        ("utf-8", "x"),
    ],
)
def test_response_body_is_decoded_losslessly(monkeypatch, encoding, declared):
    def fake_urlopen(request, timeout):
        headers = {"Content-Type": f"application/json; charset={declared}"}
        return addinfourl(
            io.BytesIO('["café"]'.encode(encoding)), headers, request.full_url, 200
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    assert http_get({"url": "https://orders.invalid/1"}, 1, 10) == Answer(
        200, '["café"]'
    )


def test_rejects_non_http_urls():
    with pytest.raises(urllib.error.URLError):
        http_get({"url": "file:///orders.json"}, 1, 10)
