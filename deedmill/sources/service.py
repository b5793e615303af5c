"""HTTP client for the paginated listing API, with retries."""

import datetime
import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum number of attempts per page, including the first request.
MAX_ATTEMPTS = 5


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request and return the status code and body. Network errors are raised."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as error:
        response = error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class Service:
    """API endpoint and retry settings. ``connections`` limits the number of concurrent requests."""

    url: str
    key: str = field(repr=False)
    page_size: int = 1000
    attempts: int = MAX_ATTEMPTS
    pause_seconds: float = 5
    timeout_seconds: float = 60
    connections: int = 8
    get: Callable[[str, float], tuple[int, str]] = http_get

    def request_page(self, deal_ymd: str, lawd_cd: str, page_no: int) -> Iterator[dict]:
        """Request a page until HTTP 200 or the attempt limit, yielding one record per attempt."""
        # Query parameter names are defined by the API.
        params = {
            "serviceKey": self.key,
            "LAWD_CD": lawd_cd,
            "DEAL_YMD": deal_ymd,
            "pageNo": page_no,
            "numOfRows": self.page_size,
        }
        url = f"{self.url}?{urllib.parse.urlencode(params)}"
        for attempt in range(1, self.attempts + 1):
            if attempt > 1:
                time.sleep(self.pause_seconds)
            try:
                status, body = self.get(url, self.timeout_seconds)
            except (OSError, http.client.HTTPException):
                status, body = None, None
            now = datetime.datetime.now(datetime.UTC)
            yield {
                "attempt": attempt,
                "fetched_at": now,
                "status_code": status,
                "body": body,
            }
            if status == 200:
                return
