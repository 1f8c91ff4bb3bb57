"""Authenticated HTTP calls to a schema registry or a search cluster."""

import base64
import ssl
import urllib.error
import urllib.request
from dataclasses import dataclass, field
from typing import NamedTuple, Protocol


class HttpResponse(NamedTuple):
    status: int
    body: bytes


class HttpClient(Protocol):
    """Interface for sending a GET request, or a POST with an NDJSON body, to a path."""

    def call(self, path: str, body: bytes | None = None) -> HttpResponse: ...


@dataclass(frozen=True)
class Endpoint:
    """A service's URL and credentials. TLS certificates are always verified.

    Attributes:
        url: Base URL of the service. Credentials are only sent over ``https``.
        user: Username for basic authentication, if required.
        password: Password for basic authentication.
        ca_file: CA bundle to use instead of the system trust store. Must exist on every node.
        timeout_seconds: Request timeout in seconds.
    """

    url: str
    user: str | None = None
    password: str = field(default="", repr=False)
    ca_file: str | None = None
    timeout_seconds: float = 60

    def __post_init__(self) -> None:
        if self.user is not None and not self.url.startswith("https://"):
            raise ValueError("a login is sent only to an https address")

    def request(self, path: str, body: bytes | None = None) -> urllib.request.Request:
        request = urllib.request.Request(self.url.rstrip("/") + path, data=body)
        if body is not None:
            request.add_header("Content-Type", "application/x-ndjson")
        if self.user is not None:
            credentials = base64.b64encode(
                f"{self.user}:{self.password}".encode()
            ).decode()
            request.add_unredirected_header("Authorization", f"Basic {credentials}")
        return request

    def call(self, path: str, body: bytes | None = None) -> HttpResponse:
        ssl_context = ssl.create_default_context(cafile=self.ca_file)
        try:
            with urllib.request.urlopen(
                self.request(path, body),
                timeout=self.timeout_seconds,
                context=ssl_context,
            ) as response:
                return HttpResponse(response.status, response.read())
        except urllib.error.HTTPError as error:
            return HttpResponse(error.code, error.read())
