"""Check that a Python worker buffers a bounded amount of streaming state."""

from __future__ import annotations

from types import SimpleNamespace

import pandas as pd
import pytest

from milepost.streaming.state import _update_state

ARROW_BATCH_ROWS = 10_000


@pytest.mark.parametrize("keys", [1, 20_000])
def test_state_is_flushed_even_when_results_are_unchanged(keys):
    stored_state = []
    state = SimpleNamespace(exists=False, update=stored_state.extend)
    input_pdf = pd.DataFrame(
        {"key": [f'{{"id":{n}}}' for n in range(keys)], "fact": "[1]"}
    )
    (output_pdf,) = _update_state(
        lambda _, events: events, lambda *_: [], (0,), iter([input_pdf]), state
    )
    buffered_groups = ARROW_BATCH_ROWS / len(output_pdf)
    assert buffered_groups < 1000 and buffered_groups * len(stored_state[0]) < 2**24
    assert not output_pdf["change"].any()
