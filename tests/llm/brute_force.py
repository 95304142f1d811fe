"""Brute-force, all-pairs reference implementation for testing the near-duplicate operators."""

import numpy as np


def label_connected_components(adjacency: np.ndarray) -> list[int]:
    """Label each node with the lowest index in its connected component, given a symmetric adjacency matrix."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(adjacency)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels.tolist()
        labels = new_labels
