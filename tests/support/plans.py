"""Helpers for inspecting the query plans recorded by the ``writes`` fixture."""

import re


def get_shuffle_keys(writes):
    """Return the set of hash partitioning columns for each shuffle in the recorded writes."""
    shuffles_per_plan = (
        re.findall(r"Exchange hashpartitioning\((.*)", plan) for _, plan in writes
    )
    return [
        set(re.findall(r"(\w+)#", keys))
        for shuffles in shuffles_per_plan
        for keys in shuffles
    ]
