"""Brute-force reference implementations used to verify the distributed algorithms."""

from __future__ import annotations

from collections.abc import Hashable, Iterable

import numpy as np


def great_circle_distance_m(
    longitude, latitude, other_longitude, other_latitude
) -> np.ndarray:
    """Compute great-circle distances from chord lengths, rounded to the nearest metre."""

    def to_unit_vector(lon, lat) -> np.ndarray:
        lon, lat = np.radians(lon), np.radians(lat)
        return np.stack(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=-1
        )

    chord = np.linalg.norm(
        to_unit_vector(longitude, latitude)
        - to_unit_vector(other_longitude, other_latitude),
        axis=-1,
    )
    return np.floor(2 * 6_371_000 * np.arcsin(chord / 2) + 0.5).astype(int)


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple[Hashable, Hashable]]
) -> set[frozenset]:
    """Return the connected components of an undirected graph as sets of nodes."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted(
            (component_by_node[src], component_by_node[dst]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {
            id(members): members for members in component_by_node.values()
        }.values()
    }


def group_nodes_by_label(
    node_labels: Iterable[tuple[Hashable, Hashable]],
) -> set[frozenset]:
    """Group ``(node, label)`` pairs into sets of nodes that share a label."""
    nodes_by_label: dict[Hashable, set] = {}
    for node, label in node_labels:
        nodes_by_label.setdefault(label, set()).add(node)
    return set(map(frozenset, nodes_by_label.values()))


def find_rejected_batches(keys_by_batch: dict[int, set]) -> set[int]:
    """Process batches in ascending ID order and return the IDs whose keys conflict with an accepted batch."""
    accepted_keys, rejected_ids = set(), set()
    for batch_id in sorted(keys_by_batch):
        if accepted_keys & keys_by_batch[batch_id]:
            rejected_ids.add(batch_id)
        else:
            accepted_keys |= keys_by_batch[batch_id]
    return rejected_ids
