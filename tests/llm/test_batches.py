import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from propensity.llm.batches import flat_bytes, chunk_bounds, rebatch_by_group


@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 30)))
@settings(derandomize=True, deadline=None)
def test_rebatch_keeps_each_group_in_one_batch(keys, split_points):
    full_batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    bounds = sorted([0, *(min(point, len(keys)) for point in split_points), len(keys)])
    batches = [full_batch[start:end] for start, end in zip(bounds, bounds[1:])]
    rebatched = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, ["key"])
    ]
    assert sum(rebatched, []) == sorted(keys)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_oversized_item_gets_its_own_chunk():
    assert chunk_bounds(np.array([2, 3, 9, 0, 5, 1]), 5).tolist() == [0, 2, 3, 5, 6]


def test_flat_bytes_handles_sliced_array():
    data, offsets = flat_bytes(pa.array(["skipped", "é", "", "ab", "left"])[1:4])
    assert (data.tobytes(), offsets.tolist()) == ("éab".encode(), [0, 2, 2, 4])
