import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from timepoint.spatial.grids import find_stationary_hotspots
from timepoint.spatial.thinning import simplify_polyline

TOLERANCE = 25
COORDINATES = ("latitude", "longitude")


def distance_to_segment(point: complex, start: complex, end: complex) -> float:
    projection = (
        ((point - start) * (end - start).conjugate()).real / abs(end - start) ** 2
        if end != start
        else 0
    )
    return abs(point - start - min(max(projection, 0), 1) * (end - start))


def is_segment_within_tolerance(
    trace, start: int, end: int, tolerance: float = TOLERANCE
) -> bool:
    return all(
        distance_to_segment(point, trace[start], trace[end]) <= tolerance
        for point in trace[start:end]
    )


def count_min_required_points(trace, tolerance: float = TOLERANCE) -> int:
    min_points = [1]
    for end in range(1, len(trace)):
        min_points.append(
            1
            + min(
                min_points[start]
                for start in range(end)
                if is_segment_within_tolerance(trace, start, end, tolerance)
            )
        )
    return min_points[-1]


def assert_within_tolerance(trace, indices: list[int]) -> None:
    assert indices[0] == 0 and indices[-1] == len(trace) - 1
    assert all(
        start < end and is_segment_within_tolerance(trace, start, end)
        for start, end in itertools.pairwise(indices)
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.builds(complex, st.integers(-5, 5), st.integers(-5, 5)),
        min_size=1,
        max_size=25,
    )
)
def test_short_traces_simplify_to_minimum_point_count(steps):
    trace = np.cumsum(steps) * 7.3
    indices = simplify_polyline(trace, TOLERANCE)
    assert_within_tolerance(trace, indices)
    assert len(indices) == count_min_required_points(trace)


def test_long_trace_preserves_corners_with_near_minimum_point_count():
    steps = np.repeat([10, 10j, 0, -10, 10], 700)
    noise = np.random.default_rng(1).normal(0, 2, (len(steps), 2)) @ [1, 1j]
    trace = np.cumsum(steps) + noise
    indices = simplify_polyline(trace, TOLERANCE)
    assert_within_tolerance(trace, indices)
    assert len(indices) <= 1.25 * 5


@pytest.mark.parametrize("length, noise_m", [(800, 20), (60_000, 0), (60_000, 20)])
def test_straight_trace_simplifies_to_endpoints_regardless_of_length(length, noise_m):
    trace = 10 * np.arange(length) + 1j * np.random.default_rng(1).uniform(
        -noise_m, noise_m, length
    )
    trace[[0, -1]] = trace[[0, -1]].real
    assert simplify_polyline(trace, TOLERANCE) == [0, length - 1]
