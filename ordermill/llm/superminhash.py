"""Vectorized shingle sets and SuperMinHash signatures for batches of texts.

Based on Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation"
(2017). Each element draws a random permutation of the signature slots and assigns the j-th slot a
candidate value of j plus a random fraction; each slot keeps its minimum. Since no element can rank
two slots first, the slots sample a set almost without replacement, which lowers the variance.
"""

import math
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordermill.llm.batches import Ragged
from ordermill.llm.words import hash_ngrams, splitmix64, position_weights, hash_words

_RANK_SHIFT = np.uint64(48)
_EMPTY_SLOT = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: pa.StringArray, shingle_words: int) -> Ragged:
    """Return the sorted, distinct word shingle hashes of each text, ignoring ASCII case."""
    shingles = hash_ngrams(hash_words(pc.ascii_lower(texts)), shingle_words)
    for start, stop in pairwise(shingles.offsets.tolist()):
        shingles.values[start:stop].sort()
    is_first = shingles.values != np.roll(shingles.values, 1)
    is_first[shingles.offsets[:-1][shingles.lengths > 0]] = True
    return shingles.where(is_first)


def signature_size(min_size: int) -> int:
    """Return the smallest prime that is at least `min_size`.

    Modulo a prime, any start and nonzero stride give a permutation of the slots. Any two positions
    in it are uniformly distributed, which is all the variance of the similarity estimate depends
    on. This avoids storing a shuffled array for each element.
    """
    candidates = count(max(min_size, 2))
    return next(
        n for n in candidates if all(n % d for d in range(2, math.isqrt(n) + 1))
    )


def compute_signatures(sets: Ragged, size: int) -> np.ndarray:
    """Return one signature of `size` slots per set; `size` must come from `signature_size`.

    Iteration j generates the j-th candidate for all elements at once. A set exits early once all
    its slots are filled, since later candidates are always larger. A large set therefore costs one
    update per element rather than one per element and slot.
    """
    signatures = np.full((len(sets), size), _EMPTY_SLOT, np.uint64)
    rng_state = splitmix64(sets.values)
    row_offsets = sets.owners * size
    slots = (rng_state % np.uint64(size)).astype(np.int16)
    strides = ((rng_state >> np.uint64(32)) % np.uint64(size - 1)).astype(np.int16) + 1
    active_sets = np.flatnonzero(sets.lengths)
    for rank in range(size):
        rng_state = splitmix64(rng_state)
        candidates = np.uint64(rank) << _RANK_SHIFT | rng_state >> (
            np.uint64(64) - _RANK_SHIFT
        )
        np.minimum.at(signatures.ravel(), row_offsets + slots, candidates)
        has_empty_slots = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slots.any():
            break
        if not has_empty_slots.all():
            is_active = np.repeat(has_empty_slots, sets.lengths[active_sets])
            rng_state = rng_state[is_active]
            row_offsets = row_offsets[is_active]
            slots = slots[is_active]
            strides = strides[is_active]
            active_sets = active_sets[has_empty_slots]
        slots += strides
        slots -= np.int16(size) * (slots >= size)
    return signatures


def compute_band_hashes(sets: Ragged, n_bands: int, band_size: int) -> np.ndarray:
    """Return one hash per LSH band of each set's signature."""
    signatures = compute_signatures(sets, signature_size(n_bands * band_size))[
        :, : n_bands * band_size
    ]
    return splitmix64(
        (signatures * position_weights(n_bands * band_size))
        .reshape(-1, n_bands, band_size)
        .sum(axis=2)
    )
