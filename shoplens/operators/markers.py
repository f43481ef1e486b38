"""Texts that mark a stored page as a robot check instead of results."""

from __future__ import annotations

MARKETA_CHALLENGE_MARKERS = (  # matched case-sensitively
    "Type the characters you see in this image",
    "/captcha/",
    "enter the characters as they are shown in the image",
)
BIDLANE_CHALLENGE_MARKERS = (  # matched against the lower-cased page
    "detected unusual traffic",
    "please verify you are a human",
)
BIDLANE_CHALLENGE_URL_PART = "/challenge?"


def is_challenge(source: str | None, url: str | None, html: str) -> bool:
    """Whether a page of ``source`` is a robot check."""
    if source == "marketa":
        return any(m in html for m in MARKETA_CHALLENGE_MARKERS)
    lower = html.lower() if source == "bidlane" else ""
    return source == "bidlane" and (BIDLANE_CHALLENGE_URL_PART in (url or "") or any(m in lower for m in BIDLANE_CHALLENGE_MARKERS))
