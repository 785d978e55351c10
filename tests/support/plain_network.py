"""Reference implementation of the network that processes one image at a time."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq

from driftlens.storage import table_path

KERNEL_SIZES = {"conv1": 4, "conv2": 3, "conv3": 2}


def read_layers(data_dir) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    units_pdf = pq.read_table(table_path(str(data_dir), "network_weights")).to_pandas()
    return {
        name: (
            np.stack(layer_pdf.weights.values).astype(float),
            layer_pdf.bias.values.astype(float),
        )
        for name, layer_pdf in units_pdf.sort_values("unit_no").groupby("layer")
    }


def run(layers: dict, features, label: int | None = None) -> dict:
    """Return layer outputs, ``probabilities`` and, given a label, the loss ``gradient`` per layer."""
    values = np.asarray(features, np.float32).astype(float).ravel()
    outputs = {}
    forward_cache = []
    for name in sorted(layers):
        weights, bias = layers[name]
        patch_indices = _patch_indices(name, len(values), weights.shape[1])
        scores = weights @ values[patch_indices] + bias[:, None]
        pool_indices = _max_pool_indices(name, np.maximum(scores, 0))
        forward_cache.append((name, values, patch_indices, scores, pool_indices))
        activations = scores if name == "output" else np.maximum(scores, 0)
        values = outputs[name] = activations.flat[pool_indices]
    outputs["probabilities"] = (
        np.exp(values - values.max()) / np.exp(values - values.max()).sum()
    )
    if label is not None:
        grad_output, outputs["gradient"] = (
            outputs["probabilities"] - np.eye(len(values))[label],
            {},
        )
        for name, inputs, patch_indices, scores, pool_indices in reversed(
            forward_cache
        ):
            grad_scores = np.zeros(scores.shape)
            grad_scores.flat[pool_indices] = grad_output
            grad_scores *= (scores > 0) | (name == "output")
            outputs["gradient"][name] = np.c_[
                grad_scores @ inputs[patch_indices].T, grad_scores.sum(axis=1)
            ]
            grad_output = np.bincount(
                patch_indices.ravel(), (layers[name][0].T @ grad_scores).ravel()
            )
    return outputs


def probabilities(layers: dict, features) -> np.ndarray:
    return run(layers, features)["probabilities"]


def _patch_indices(name: str, num_inputs: int, fan_in: int) -> np.ndarray:
    """Return im2col input indices, with one row per weight and one column per output position."""
    if name not in KERNEL_SIZES:
        return np.arange(num_inputs)[:, None]
    kernel_size = KERNEL_SIZES[name]
    channels = fan_in // kernel_size**2
    in_size = int(np.sqrt(num_inputs // channels))
    indices = np.arange(num_inputs).reshape(channels, in_size, in_size)
    out_size = in_size - kernel_size + 1
    offsets = product(range(channels), range(kernel_size), range(kernel_size))
    return np.array(
        [
            indices[ch, r : r + out_size, c : c + out_size].ravel()
            for ch, r, c in offsets
        ]
    )


def _max_pool_indices(name: str, values: np.ndarray) -> np.ndarray:
    """Return the flat index of the first maximum in each pooling window."""
    indices = np.arange(values.size)
    if name in KERNEL_SIZES:
        in_size = int(np.sqrt(values.shape[1]))
        indices = np.pad(
            indices.reshape(-1, in_size, in_size),
            [(0, 0), *[(0, in_size % 2)] * 2],
            "edge",
        )
        windows = np.array(
            [indices[:, r::2, c::2].ravel() for r, c in np.ndindex(2, 2)]
        ).T
    else:
        windows = indices.reshape(-1, 1 if name == "output" else 2)
    return windows[np.arange(len(windows)), values.ravel()[windows].argmax(axis=1)]
