import numpy as np


def connected_component_ids(adjacency):
    """Return the lowest index in each node's component, given a symmetric adjacency matrix."""
    adjacency = adjacency | np.eye(len(adjacency), dtype=bool)
    labels = np.arange(len(adjacency))
    while (
        (new_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1))
        != labels
    ).any():
        labels = new_labels
    return labels.tolist()
