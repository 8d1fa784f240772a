"""Property-based tests comparing executor-side kernels with plain Python reference implementations."""

import math
import pickle
import subprocess
import sys
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from corated.kernels import arrays
from corated.kernels.graph import label_components
from corated.kernels.nearest import find_nearest_in_block
from corated.kernels.sparse import listed_overlaps
from tests.support import collect_by_key, collect_sorted_rows

IDS = st.sampled_from([-(2**63), -1, 0, 1, 2, 3, 4, 5, 2**40, 2**63 - 1])
MATRICES = st.dictionaries(
    IDS,
    st.dictionaries(IDS, st.integers(0, 10).map(lambda x: x / 2), min_size=1),
    min_size=1,
)

hypothesis_settings = settings(deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module", autouse=True)
def many_small_steps():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "STEP", 7)
        yield


@hypothesis_settings
@given(MATRICES)
def test_overlap_sums(matrix):
    rows = [
        {"id": key, "members": list(row), "values": list(row.values())}
        for key, row in matrix.items()
    ]
    pairs = sorted(product(matrix, repeat=2))
    expected = []
    for a, b in pairs:
        shared = [
            (matrix[a][member], matrix[b][member])
            for member in matrix[a]
            if member in matrix[b]
        ]
        terms = [(1, x, y, x * x, y * y, x * y) for x, y in shared] + [(0,) * 6]
        expected.append((a, b, *map(sum, zip(*terms))))
    assert (
        collect_sorted_rows(
            listed_overlaps(
                pa.table(list(zip(*pairs)), ["a", "b"]), pa.Table.from_pylist(rows)
            )
        )
        == expected
    )


@hypothesis_settings
@given(MATRICES, st.integers(1, 4))
def test_nearest_items(histories, k):
    items = sorted({item for history in histories.values() for item in history})
    users_by_item = {
        item: {user for user in histories if item in histories[user]} for item in items
    }
    rows = [
        {
            "id": user,
            "member": list(rated_items),
            "n": [len(users_by_item[item]) for item in rated_items],
        }
        | dict.fromkeys(["heavy", "spare"], [0] * len(rated_items))
        for user, rated_items in histories.items()
    ]
    expected = {}
    for a in items:
        overlaps = {
            b: len(users_by_item[a] & users_by_item[b])
            for b in items
            if b != a and users_by_item[a] & users_by_item[b]
        }
        ranked = sorted(
            overlaps,
            key=lambda b: -round(
                overlaps[b] / math.sqrt(len(users_by_item[a]) * len(users_by_item[b])),
                9,
            ),
        )
        expected |= {(a, b): overlaps[b] for b in ranked[:k]}
    assert (
        collect_by_key(
            find_nearest_in_block(
                pa.table({"id": items}), pa.Table.from_pylist(rows), k
            )
        )
        == expected
    )


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_connected_components(edges):
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node |= dict.fromkeys(merged, merged)
    labels = label_components(pa.table(list(zip(*edges)), ["a", "b"]))
    assert collect_by_key(labels, 1) == {
        node: min(nodes) for node, nodes in component_by_node.items()
    }


def test_kernel_deserializes_without_package_installed(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'corated' not in sys.modules"
    pickled_kernel = cloudpickle.dumps(listed_overlaps, pickle.HIGHEST_PROTOCOL)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_kernel, cwd=tmp_path, check=True
    )
