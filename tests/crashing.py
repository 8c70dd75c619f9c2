"""Fault injection helpers for failing a job at a chosen step."""

from itertools import count
from unittest.mock import patch


class InjectedFailure(Exception):
    pass


def inject_failure(target: object, attribute: str, after_calls: int = 0):
    """Return a context manager that makes ``target.attribute`` fail after ``after_calls`` calls."""
    original = getattr(target, attribute)
    call_counter = count()

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= after_calls:
            raise InjectedFailure(f"crashed in {attribute}")
        return original(*args, **kwargs)

    return patch.object(target, attribute, call_or_fail)
