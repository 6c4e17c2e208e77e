"""File-based RPC from a streaming source to its Spark session, using the shared folder.

Spark plans a Python source in a separate process, which has no session and cannot run jobs.
"""

from __future__ import annotations

import hashlib
import json
import logging
import os
import secrets
import threading
import time
import uuid
from collections.abc import Callable

from pyarrow import fs

from tidemark import errors
from tidemark.sources.arrow_files import open_file_system

logger = logging.getLogger(__name__)

# On both sides, the poll interval is this fraction of the elapsed wait, clamped to these limits.
_BACKOFF_FACTOR = 0.05
_MIN_PAUSE_SECONDS = 0.002
_MAX_PAUSE_SECONDS = 0.25


class Mailbox:
    """A folder of request and response files, each deleted once it is read.

    Requests may contain passwords, so messages are encrypted with a key that is never persisted.
    """

    def __init__(self, folder: str):
        self._files, self._root = open_file_system(folder)
        self._files.create_dir(self._root)
        self._key = secrets.token_bytes(32)

    def ask(self, **request: object) -> object:
        """Send a request and block until the session responds, re-raising any remote error."""
        request_id = uuid.uuid4().hex
        sent_at = time.monotonic()
        parent_pid = os.getppid()
        self._put(f"{request_id}.question", request)
        while not self._files.get_file_info(
            f"{self._root}/{request_id}.answer"
        ).is_file:
            if os.getppid() != parent_pid:
                raise errors.TidemarkError("the session ended before it answered")
            _sleep_with_backoff(sent_at)
        response = self._take(f"{request_id}.answer")
        if "error" in response:
            raise getattr(errors, response["error"], errors.TidemarkError)(
                response["message"]
            )
        return response["answer"]

    def answer_while(
        self, is_open: Callable[[], bool], handler: Callable[..., object]
    ) -> None:
        """Handle each request in its own thread so that streams do not block each other."""
        last_request_at = time.monotonic()
        while is_open():
            _sleep_with_backoff(last_request_at)
            try:
                selector = fs.FileSelector(self._root, allow_not_found=True)
                for file in self._files.get_file_info(selector):
                    if file.extension == "question":
                        args = file.base_name, self._take(file.base_name), handler
                        threading.Thread(
                            target=self._reply, args=args, daemon=True
                        ).start()
                        last_request_at = time.monotonic()
            except (OSError, ValueError):
                logger.warning(
                    "could not read the questions in %s", self._root, exc_info=True
                )

    def _reply(
        self, filename: str, request: dict, handler: Callable[..., object]
    ) -> None:
        try:
            response = {"answer": handler(**request)}
        except Exception as exc:
            response = {"error": type(exc).__name__, "message": str(exc)}
        self._put(filename.replace(".question", ".answer"), response)

    def _put(self, filename: str, message: dict) -> None:
        path = f"{self._root}/{filename}"
        with self._files.open_output_stream(f"{path}.draft") as file:
            file.write(self._ciphered(filename, json.dumps(message).encode()))
        self._files.move(f"{path}.draft", path)

    def _take(self, filename: str) -> dict:
        path = f"{self._root}/{filename}"
        with self._files.open_input_stream(path) as file:
            message = json.loads(self._ciphered(filename, file.read()))
        self._files.delete_file(path)
        return message

    def _ciphered(self, filename: str, data: bytes) -> bytes:
        keystream = hashlib.shake_256(self._key + filename.encode()).digest(len(data))
        return (int.from_bytes(data) ^ int.from_bytes(keystream)).to_bytes(len(data))


def _sleep_with_backoff(waiting_since: float) -> None:
    delay = (time.monotonic() - waiting_since) * _BACKOFF_FACTOR
    time.sleep(min(max(delay, _MIN_PAUSE_SECONDS), _MAX_PAUSE_SECONDS))
