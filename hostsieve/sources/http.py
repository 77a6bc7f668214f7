"""HTTP downloads with a single end-to-end deadline, from DNS lookup to the last byte."""

import base64
import http.client
import io
import socket
import string
import threading
import time
import urllib.request
from collections.abc import Callable
from concurrent.futures import Future
from contextlib import closing
from typing import BinaryIO
from urllib.parse import SplitResult, quote, unquote_to_bytes, urljoin, urlsplit

from hostsieve.settings import MAX_REDIRECTS, REDIRECT_STATUSES

_CONNECTION_CLASSES = {
    "http": http.client.HTTPConnection,
    "https": http.client.HTTPSConnection,
}


class Network:
    """Injectable socket factory and clock for downloads."""

    def now(self) -> float:
        """Return the monotonic clock time in seconds."""
        return time.monotonic()

    def connect(self, url: str, seconds: float) -> socket.socket:
        """Open a socket to the server at `url`, with a total timeout of `seconds`.

        DNS lookups have no timeout, and the socket timeout resets for each resolved address and
        handshake step. Connecting therefore runs in a daemon thread that is abandoned on timeout.
        """
        future: Future[socket.socket] = Future()

        def open_socket() -> None:
            try:
                future.set_result(self.open(url, seconds))
            except Exception as exc:
                future.set_exception(exc)

        threading.Thread(target=open_socket, daemon=True).start()
        try:
            return future.result(seconds)
        except TimeoutError:
            future.add_done_callback(lambda f: f.exception() or f.result().close())
            raise TimeoutError("timed out while connecting") from None

    def open(self, url: str, seconds: float) -> socket.socket:
        """Resolve the host, connect and complete the handshake, honoring proxy settings."""
        parsed_url = _split_url(url)
        connection_cls = _CONNECTION_CLASSES[parsed_url.scheme]
        host_port = _get_origin(parsed_url)[1:]
        proxy = urllib.request.getproxies().get(parsed_url.scheme)
        if proxy and not urllib.request.proxy_bypass(parsed_url.hostname):
            connection = connection_cls(
                _split_url(proxy).hostname, _split_url(proxy).port, timeout=seconds
            )
            connection.set_tunnel(*host_port)
        else:
            connection = connection_cls(*host_port, timeout=seconds)
        connection.connect()
        return connection.sock


def http_get(
    url: str, body: BinaryIO, seconds: float, network: Network = Network()
) -> int:
    """Follow redirects, stream the final response into `body` and return its status code.

    Each operation uses the remaining time as its timeout, so slow headers or a stalled body cannot
    exceed `seconds`. Only HTTP and HTTPS are supported, so a registry entry cannot read local files
    on an executor. URLs without a scheme default to HTTP. Credentials in the URL (`user:password@`)
    are sent as basic authentication, but never to a different origin (scheme, host and port).
    """
    deadline = network.now() + seconds
    credentials_by_origin = {}

    def get_remaining_seconds() -> float:
        if (remaining := deadline - network.now()) < 0:
            raise TimeoutError("timed out")
        return remaining

    for _ in range(MAX_REDIRECTS + 1):
        parsed_url = _split_url(url)
        if parsed_url.scheme not in _CONNECTION_CLASSES or not parsed_url.hostname:
            raise ValueError("not an HTTP address")
        if parsed_url.username is not None:
            credentials_by_origin[_get_origin(parsed_url)] = (
                f"{parsed_url.username}:{parsed_url.password or ''}"
            )
        with closing(network.connect(url, get_remaining_seconds())) as sock:
            deadline_sock = _DeadlineSocket(sock, get_remaining_seconds)
            response = _send_request(
                parsed_url,
                deadline_sock,
                credentials_by_origin.get(_get_origin(parsed_url)),
            )
            location = response.getheader("Location")
            if response.status in REDIRECT_STATUSES and location:
                url = urljoin(
                    parsed_url.geturl(),
                    location.encode("latin-1").decode(errors="replace"),
                )
                continue
            while chunk := response.read1(1 << 16):
                body.write(chunk)
            if response.length:
                raise http.client.IncompleteRead(b"", response.length)
            return response.status
    raise http.client.HTTPException(f"more than {MAX_REDIRECTS} redirects")


class _DeadlineSocket(io.RawIOBase):
    """Minimal socket wrapper for `http.client` that limits each call to the remaining time."""

    def __init__(self, sock: socket.socket, get_remaining_seconds: Callable[[], float]):
        self._connected = sock
        self._seconds_left = get_remaining_seconds

    def sendall(self, data: bytes) -> None:
        self._connected.settimeout(self._seconds_left())
        self._connected.sendall(data)

    def readinto(self, buffer: memoryview) -> int:
        self._connected.settimeout(self._seconds_left())
        return self._connected.recv_into(buffer)

    def readable(self) -> bool:
        return True

    def makefile(self, mode: str) -> BinaryIO:
        return io.BufferedReader(_DeadlineSocket(self._connected, self._seconds_left))


def _send_request(
    parsed_url: SplitResult, sock: _DeadlineSocket, credentials: str | None
) -> http.client.HTTPResponse:
    connection = http.client.HTTPConnection(parsed_url.hostname, parsed_url.port or 80)
    connection.sock = sock
    target = (parsed_url.path or "/") + (
        f"?{parsed_url.query}" if parsed_url.query else ""
    )
    headers = {"User-Agent": "hostsieve", "Connection": "close"}
    if credentials:
        headers["Authorization"] = b"Basic " + base64.b64encode(
            unquote_to_bytes(credentials)
        )
    connection.request("GET", quote(target, safe=string.punctuation), headers=headers)
    return connection.getresponse()


def _get_origin(parsed_url: SplitResult) -> tuple[str, str, int]:
    port = parsed_url.port or _CONNECTION_CLASSES[parsed_url.scheme].default_port
    return parsed_url.scheme, parsed_url.hostname, port


def _split_url(url: str) -> SplitResult:
    return urlsplit(url if "://" in url else f"http://{url}")
