"""Tests for feed downloads, using fake HTTP responses. No real sockets are opened."""

import base64
import http.client
import io
import threading

import pytest

from hostsieve import schemas
from hostsieve.sources import downloads
from hostsieve.sources.http import Network, http_get
from tests.compare import assert_rows_equal
from tests.helpers import frame, make_registry_df

RESPONSES = {
    "/list": b"HTTP/1.1 200 OK\r\nContent-Length: 10\r\n\r\na.example\n",
    "/chunked": b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nab\r\n0\r\n\r\n",
    "/moved": b"HTTP/1.1 302 Found\r\nLocation: /list\r\nContent-Length: 0\r\n\r\n",
    "/gone": b"HTTP/1.1 404 Not Found\r\nContent-Length: 4\r\n\r\nnope",
    "/cut-off": b"HTTP/1.1 200 OK\r\nContent-Length: 99\r\n\r\na.example\n",
    "/same": b"HTTP/1.1 302 Found\r\nLocation: https://FEEDS.example:443/list\r\n\r\n",
    "/other-host": b"HTTP/1.1 302 Found\r\nLocation: //other.example/list\r\n\r\n",
    "/other-port": b"HTTP/1.1 302 Found\r\nLocation: //feeds.example:8443/list\r\n\r\n",
    "/in-the-clear": b"HTTP/1.1 302 Found\r\nLocation: http://feeds.example/list\r\n\r\n",
    "/circle": b"HTTP/1.1 302 Found\r\nLocation: /circle\r\nContent-Length: 0\r\n\r\n",
}


class FakeNetwork(Network):
    """Fake network and socket that returns one byte per read, after a simulated `delay`."""

    def __init__(self, delay=lambda sent: 0):
        self.delay, self.clock = delay, 0

    def now(self):
        return self.clock

    def connect(self, url, seconds):
        return self

    def settimeout(self, seconds):
        self.timeout = seconds

    def sendall(self, request: bytes):
        self.request, self.sent = request, b""

    def recv_into(self, buffer):
        self.clock += min(self.delay(self.sent), self.timeout)
        if self.delay(self.sent) > self.timeout:
            raise TimeoutError("timed out")
        byte = RESPONSES[self.request.split()[1].decode()][len(self.sent) :][:1]
        self.sent += byte
        buffer[: len(byte)] = byte
        return len(byte)

    def close(self):
        pass


@pytest.mark.parametrize(
    ("url", "status", "content"),
    [
        ("http://feeds.example/list", 200, b"a.example\n"),
        ("feeds.example/moved", 200, b"a.example\n"),
        ("https://feeds.example/chunked", 200, b"ab"),
        ("http://feeds.example/gone#why", 404, b"nope"),
    ],
)
def test_http_get_returns_final_status_and_writes_body(url, status, content):
    body, network = io.BytesIO(), FakeNetwork()
    assert (http_get(url, body, 5, network), body.getvalue()) == (status, content)
    assert b"Host: feeds.example\r\n" in network.request


@pytest.mark.parametrize(
    ("url", "failure"),
    [
        ("http://feeds.example/cut-off", http.client.IncompleteRead),
        ("http://feeds.example/circle", http.client.HTTPException),
        (f"file://{__file__}", ValueError),
    ],
)
def test_http_get_raises_on_truncated_body_redirect_loop_or_file_url(url, failure):
    with pytest.raises(failure):
        http_get(url, io.BytesIO(), 5, FakeNetwork())


@pytest.mark.parametrize(
    ("path", "delay"),
    [
        pytest.param("list", lambda sent: 10, id="dripped headers"),
        pytest.param(
            "list", lambda sent: 119 * sent.endswith((b"OK", b"a.")), id="stalled body"
        ),
        pytest.param("moved", lambda sent: 70 * (not sent), id="slow only in sum"),
    ],
)
def test_http_get_enforces_total_timeout(path, delay):
    network = FakeNetwork(delay)
    with pytest.raises(TimeoutError):
        http_get(f"http://feeds.example/{path}", io.BytesIO(), 120, network)
    assert network.clock == 120


@pytest.mark.parametrize(
    ("path", "is_sent"),
    [("list", True), ("moved", True), ("same", True)]
    + [("other-host", False), ("other-port", False), ("in-the-clear", False)],
)
def test_credentials_are_sent_only_to_same_origin(path, is_sent):
    # The username and password are dummy test values.
    network = FakeNetwork()
    header = b"Basic " + base64.b64encode("user:p@ss:é".encode())
    assert (
        http_get(
            f"https://user:p%40ss:é@feeds.example/{path}", io.BytesIO(), 5, network
        )
        == 200
    )
    assert (header in network.request, b"Authorization" in network.request) == (
        is_sent,
        is_sent,
    )


def test_stalled_dns_lookup_or_handshake_times_out():
    unblocked = threading.Event()
    closed = threading.Event()

    class StalledNetwork(Network):
        close = staticmethod(closed.set)

        def open(self, url, seconds):
            unblocked.wait(60)
            return self

    with pytest.raises(TimeoutError, match="connecting"):
        http_get("https://feeds.example/list", io.BytesIO(), 0.2, StalledNetwork())
    unblocked.set()
    assert closed.wait(60)


def test_connection_error_is_propagated():
    class RefusingNetwork(Network):
        def open(self, url, seconds):
            raise ConnectionRefusedError

    with pytest.raises(ConnectionRefusedError):
        http_get("https://feeds.example/list", io.BytesIO(), 60, RefusingNetwork())


def test_downloads_feeds_with_names_exceeding_filename_limit(spark, tmp_path):
    def transport(url, body, seconds):
        body.write(b"a.example")
        return 200

    names = ["x" * 249, "x" * 250, "x" * 300]
    fetches = downloads.download_feeds(
        make_registry_df(spark, names), str(tmp_path), transport
    )
    lines = downloads.read_feed_lines(spark, str(tmp_path), fetches)
    assert_rows_equal(lines, [(name, 1, "a.example") for name in names])


def test_storage_failure_is_raised_instead_of_recorded_as_fetch_error(spark, tmp_path):
    def transport(url, body, seconds):
        with open("/dev/full", "wb", buffering=0) as body._file:
            body.write(b"a.example")

    with pytest.raises(Exception, match="StorageFailed"):
        downloads.download_feeds(
            make_registry_df(spark, ["a"]), str(tmp_path), transport
        )


def test_each_valid_source_is_downloaded_once(spark, tmp_path):
    call_log_path = tmp_path / "calls"
    feeds_dir = tmp_path / "feeds"

    def transport(url, body, seconds):
        with call_log_path.open("a") as log:
            log.write(f"{url}:{seconds} ")
        if url == "down":
            body.write(b"half")
            raise TimeoutError("too slow")
        body.write(
            {"good": b"a.example\r\nb.example", "empty": b"", "gone": b"nope"}[url]
        )
        return 404 if url == "gone" else 200

    sources = [
        ("_a", "old"),
        ("_a", "good"),
        ("007", "empty"),
        ("c", "gone"),
        ("d", "down"),
    ]
    sources += [("e", None), ("../f", "good"), (None, "good")]
    registry = frame(
        spark,
        schemas.REGISTRY,
        [(i, name, None, url) for i, (name, url) in enumerate(sources)],
    )
    for _ in range(2):
        assert_rows_equal(
            downloads.download_feeds(registry, str(feeds_dir), transport),
            [
                ("_a", "good", 200, 20, None),
                ("007", "empty", 200, 0, None),
                ("c", "gone", 404, 4, None),
                ("d", "down", None, None, "TimeoutError: too slow"),
                ("e", None, None, None, "the source has no URL"),
            ],
        )
    assert sorted(call_log_path.read_text().split()) == [
        "down:120",
        "empty:120",
        "gone:120",
        "good:120",
    ]
    assert sorted(path.name for path in feeds_dir.iterdir()) == [
        "007.txt",
        "_a.txt",
        "c.error",
        "fetches",
    ]
    lines = downloads.read_feed_lines(spark, str(feeds_dir))
    assert_rows_equal(lines, [("_a", 1, "a.example\r"), ("_a", 2, "b.example")])


def test_reconcile_feed_files_distinguishes_empty_from_missing_files(spark, tmp_path):
    for name, text in {
        "_a": "\ufeffx\r\ny\n",
        "007": "",
        "extra": "x",
        "no good": "x",
    }.items():
        (tmp_path / f"{name}.txt").write_bytes(text.encode())
    assert_rows_equal(
        downloads.reconcile_feed_files(
            make_registry_df(spark, ["_a", "007", "7", "7", "../x", None]),
            str(tmp_path),
        ),
        [
            ("_a", True, "present", 8, 2),
            ("007", True, "empty", 0, 0),
            ("7", True, "absent", None, None),
            ("extra", False, "present", 1, 0),
        ],
    )
