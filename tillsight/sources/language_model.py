"""A client for a hosted language model that speaks the chat-completions protocol."""

from __future__ import annotations

import json
import os
from urllib.request import Request, urlopen

from tillsight.settings import NarratorSettings


def complete(settings: NarratorSettings, instructions: str, message: str) -> str:
    """Send one chat-completion request and return the response text."""
    headers = {"Content-Type": "application/json"}
    if settings.key_variable:
        headers["Authorization"] = f"Bearer {os.environ[settings.key_variable]}"
    messages = [
        {"role": "system", "content": instructions},
        {"role": "user", "content": message},
    ]
    body = json.dumps({"model": settings.model, "messages": messages, "temperature": 0})
    request = Request(settings.endpoint, body.encode("utf-8"), headers)
    with urlopen(request, timeout=settings.timeout_seconds) as response:
        return json.load(response)["choices"][0]["message"]["content"]
