"""Tests that Python worker memory usage stays close to the input size."""

import pickle
import tracemalloc
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from wearwatch.session import _BroadcastPayload


def measure_peak_bytes(func: Callable[[], object]) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_broadcast_array_deserializes_without_extra_copy():
    values = np.arange(10**6)
    serialized = pickle.dumps(
        _BroadcastPayload({"values": values}), pickle.HIGHEST_PROTOCOL
    )
    np.testing.assert_array_equal(pickle.loads(serialized)["values"], values)
    assert measure_peak_bytes(lambda: pickle.loads(serialized)) < 1.2 * values.nbytes
