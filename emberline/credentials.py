"""Credentials for HTTP Basic authentication."""

import base64
import urllib.request
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Credentials:
    """A username and password. The password is omitted from `repr` to keep it out of logs."""

    user: str
    password: str = field(repr=False)

    def sign(self, request: urllib.request.Request) -> None:
        """Add a Basic auth header to `request`. The header is not forwarded on redirects."""
        token = base64.b64encode(f"{self.user}:{self.password}".encode()).decode()
        request.add_unredirected_header("Authorization", f"Basic {token}")
