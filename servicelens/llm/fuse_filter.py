"""Binary fuse filters: static sets that answer "perhaps" or "certainly not".

A key has one slot in each of three neighbouring segments.  The fingerprints
are chosen so that the three slots of every stored key combine to its own.
"""

from __future__ import annotations

import numpy as np

_U = np.uint64


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    h = keys.astype(np.uint64) ^ _U(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> _U(shift))) * _U(factor)
    return h ^ (h >> _U(33))


def _slots(h: np.ndarray, segments: int, width: int) -> np.ndarray:
    first = ((h >> _U(32)) * _U(segments)) >> _U(32)
    at = [h & _U(width - 1), (h >> _U(13)) & _U(width - 1), (_mixed(h, 1)) & _U(width - 1)]
    return np.stack([(first + _U(i)) * _U(width) + x for i, x in enumerate(at)]).astype(np.int64)


def _fingerprint(h: np.ndarray) -> np.ndarray:
    return (_mixed(h, 2) >> _U(48)).astype(np.uint16)


def build(keys: np.ndarray) -> dict:
    """A filter over distinct 64-bit keys: ``seed``, ``segments``, ``width`` and ``slots``."""
    n = len(keys)
    width = 1 << max(2, int(np.log2(max(n, 2)) * 0.75))
    segments = max(1, int(n * (1.25 + 4 / np.log2(n + 4)) / width) + 1)
    for seed in range(1, 1000):
        h = _mixed(keys, seed)
        places = _slots(h, segments, width)
        order = _peeled(places, (segments + 2) * width)
        if order is not None:
            slots, prints = np.zeros((segments + 2) * width, np.uint16), _fingerprint(h)
            for key, slot in reversed(order):
                slots[slot] = 0
                slots[slot] = prints[key] ^ np.bitwise_xor.reduce(slots[places[:, key]], axis=0)
            return {"seed": seed, "segments": segments, "width": width, "slots": slots.tobytes()}
        segments += max(1, segments // 50)
    raise ValueError("keys of a filter must be distinct")


def _peeled(places: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, slots): each key alone in its slot among the keys not yet taken out."""
    n = places.shape[1]
    count = np.bincount(places.ravel(), minlength=size)
    total = np.zeros(size, np.int64)
    np.add.at(total, places.ravel(), np.tile(np.arange(n), 3))
    order, left, alone = [], n, np.flatnonzero(count == 1)
    while len(alone):
        keys, first = np.unique(total[alone], return_index=True)
        order.append((keys, alone[first]))
        left -= len(keys)
        touched = places[:, keys].ravel()
        np.subtract.at(count, touched, 1)
        np.subtract.at(total, touched, np.tile(keys, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return order if left == 0 else None


def may_hold(built: dict, keys: np.ndarray) -> np.ndarray:
    """False for keys that are certainly not in the filter."""
    if not len(keys):
        return np.zeros(0, bool)
    h = _mixed(keys, built["seed"])
    slots = np.frombuffer(built["slots"], np.uint16)
    return np.bitwise_xor.reduce(slots[_slots(h, built["segments"], built["width"])], axis=0) == _fingerprint(h)
