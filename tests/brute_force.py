"""Brute-force reference implementations of the operators."""

import math
from collections import defaultdict
from fractions import Fraction


def quantile(values, probability) -> Fraction:
    sorted_values = sorted(map(Fraction, values))
    position = Fraction(str(probability)) * (len(sorted_values) - 1)
    lower = sorted_values[math.floor(position)]
    upper = sorted_values[math.ceil(position)]
    return lower + (upper - lower) * (position % 1)


def remove_outliers_iteratively(values):
    """Yield ``(value, iteration, side)`` for each outlier removed by repeatedly applying the 1.5 * IQR rule."""
    iteration = 0
    while len(values) >= 4:
        iteration += 1
        q1 = quantile(values, 0.25)
        q3 = quantile(values, 0.75)
        lower_bound, upper_bound = q1 - (q3 - q1) * 3 / 2, q3 + (q3 - q1) * 3 / 2
        inliers = [value for value in values if lower_bound <= value <= upper_bound]
        if len(inliers) == len(values):
            return
        yield from (
            (value, iteration, "low") for value in values if value < lower_bound
        )
        yield from (
            (value, iteration, "high") for value in values if value > upper_bound
        )
        values = inliers


def root_and_depth(parents: dict, node) -> tuple:
    for depth in range(len(parents) + 1):
        if parents.get(node) in (None, node):
            return node, depth
        node = parents[node]
    return None, None


def components(edges) -> dict:
    neighbours, component_ids = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def within_one_edit(left: str, right: str) -> bool:
    prefix_length = next(
        (i for i, (a, b) in enumerate(zip(left, right)) if a != b),
        min(len(left), len(right)),
    )
    left, right = left[prefix_length:], right[prefix_length:]
    return left[1:] in (right, right[1:]) or left == right[1:]


def rank_bounds(
    sorted_values: list, probability: float, relative_error: float = 0.001
) -> tuple:
    """Return the lower and upper bounds for an approximate quantile."""
    size = len(sorted_values)
    ranks = (
        math.floor((probability - relative_error) * size),
        math.ceil((probability + relative_error) * size) + 1,
    )
    return tuple(sorted_values[min(max(rank, 1), size) - 1] for rank in ranks)


def area_under_roc(scores, labels) -> float:
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / len(positives) / len(negatives)
