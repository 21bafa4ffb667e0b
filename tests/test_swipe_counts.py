"""Memory and state calls of the swipe streams."""

from __future__ import annotations

from datetime import datetime

import pandas as pd
from likewise.streaming.live import LikeCounter


class Counts(dict):
    """A map state that counts its calls."""

    calls = 0

    def getMapState(self, *_):
        return self

    def getValue(self, key):
        self.calls += 1
        return self.get(key)

    def updateValue(self, key, value):
        self.calls += 1
        self[key] = value


def test_state_calls_do_not_grow_with_members():
    state, counter = Counts(), LikeCounter(5)
    counter.init(state)

    def alerts(likes):
        rows = pd.DataFrame(likes, columns=["user_id", "window_ms", "micros", "partition", "offset"])
        return [tuple(r) for out in counter.handleInputRows((0,), iter([rows[:150], rows[150:]]), None) for r in out.itertuples(index=False)]

    assert alerts([(f"u{i}", 0, 9 - k, 0, i) for k in range(3) for i in range(100)]) == []
    assert sorted(alerts([("u1", 0, 30, 0, 7), ("u1", 0, 20, 0, 8), ("u1", 0, 10, 0, 9), ("u2", 0, 5, 0, 1)])) == [("u1", 0, 20)]
    assert alerts([("u1", 0, 40, 0, 10)]) == []  # reported before
    assert state.calls == 6
