"""Classify lines as dense or sparse by their text-to-tag ratio.

Based on Weninger, Hsu and Han (WWW 2010). Gaussian smoothing raises the ratios of headings and short
paragraphs within an article and suppresses isolated long lines among links. Each line then has two
features: its smoothed ratio and the gradient magnitude, which boosts lines at article boundaries.
The feature vectors are clustered, and the cluster at the origin is labelled sparse.
"""

import numpy as np

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING = 1.5
# Characters per tag at which the scaled ratio reaches 0.5. Scaled ratios saturate towards 1 so that
# one very long paragraph does not make all the others look sparse.
HALF_SATURATION_RATIO = 100


def classify_dense_lines(
    ratios: np.ndarray, smoothing: float = SMOOTHING
) -> np.ndarray:
    """Return a boolean mask of the lines in the dense cluster."""
    smoothed = gaussian_smooth(ratios / (ratios + HALF_SATURATION_RATIO), smoothing)
    padded = np.concatenate([[0], smoothed, [0]])
    return in_dense_cluster(
        np.stack([smoothed, np.abs(padded[2:] - padded[:-2])], axis=1)
    )


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve ``values`` with a Gaussian kernel, zero-padding both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / (sigma or 1)) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius : radius + len(values)]


def in_dense_cluster(points: np.ndarray) -> np.ndarray:
    """Return the dense cluster's mask, using k-means (k=2) with one centroid fixed at the origin.

    The decision boundary lies halfway between the two centroids.
    """
    dense_mask = points[:, 0] == points[:, 0].max()
    while True:
        centroid = points[dense_mask].mean(axis=0)
        expanded_mask = dense_mask | (2 * points @ centroid > centroid @ centroid)
        if (expanded_mask == dense_mask).all():
            return dense_mask
        dense_mask = expanded_mask


def find_dense_regions(dense_mask: np.ndarray) -> list[slice]:
    """Return a slice for each contiguous run of dense lines."""
    boundaries = np.flatnonzero(
        np.diff(dense_mask, prepend=False, append=False)
    ).tolist()
    return list(map(slice, boundaries[::2], boundaries[1::2]))
