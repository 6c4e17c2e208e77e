"""Questions and answers between a source's process and its session."""

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from tidemark import DataLossError, TidemarkError
from tidemark.sources.mailbox import Mailbox


def answer(password):
    if password == "lost":
        raise DataLossError("rows are gone")
    return len(password)


def test_answers_and_errors_arrive_and_no_question_is_readable_or_kept(tmp_path):
    mailbox = Mailbox(str(tmp_path))
    closed = threading.Event()
    with ThreadPoolExecutor() as pool:
        # The password is made up for the test.
        reply = pool.submit(mailbox.ask, password="correct horse")
        while not (waiting := list(tmp_path.glob("*.question"))):
            time.sleep(0.01)
        stored = waiting[0].read_bytes()
        pool.submit(mailbox.answer_while, lambda: not closed.is_set(), answer)
        try:
            assert reply.result() == 13 and b"horse" not in stored
            with pytest.raises(DataLossError, match="rows are gone"):
                mailbox.ask(password="lost")
            with pytest.raises(TidemarkError, match="has no len"):
                mailbox.ask(password=None)
        finally:
            closed.set()
    assert list(tmp_path.iterdir()) == []
