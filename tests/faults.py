"""Fault injection helpers for simulating a job crash."""

from __future__ import annotations


class InjectedFailure(Exception):
    """Raised by a test to abort the job."""


def stop(*_args: object, **_kwargs: object) -> None:
    raise InjectedFailure
