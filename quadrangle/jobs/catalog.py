"""All jobs by name, for command-line runs and tests."""

from __future__ import annotations

import inspect

from quadrangle.jobs import notifications, quality, reports, sources, writes
from quadrangle.streaming import badges, drops, feeds, notices, rooms

_MODULES = (reports, notifications, quality, writes, sources)

#: Each runs its stream over everything available and returns the result.
STREAMS = {stream.__name__: stream for stream in (
    rooms.room_subscriptions, notices.stream_store_notifications, notices.stream_leave_decisions,
    notices.stream_route_notifications, badges.stream_unread_badges,
    drops.stream_attendance_drops, feeds.stream_notification_feeds)}


def _collect() -> dict:
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if (inspect.isfunction(fn) and fn.__module__ == module.__name__
                    and not name.startswith(("_", "write_", "run_"))
                    and not name.endswith("_result")):
                jobs[name] = fn
    return jobs


JOBS = _collect() | STREAMS
