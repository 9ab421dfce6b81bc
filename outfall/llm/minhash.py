"""b-bit MinHash signatures (Li and König, 2010) with LSH band keys for candidate generation."""

from math import ceil, log, sqrt

import numpy as np

from outfall.llm.batches import combine_hashes

MAX_FALSE_NEGATIVE_RATE = 1e-6
"""Maximum probability that a pair exactly at the similarity threshold shares no LSH band."""

_SAFETY_SIGMAS = 5.5
_SHINGLE_BATCH_SIZE = 512


class BitMinHash:
    """A b-bit MinHash scheme tuned to a similarity threshold.

    Uses the most rows per band that keep the false negative rate at the threshold within its limit. Band keys use
    the full MinHash values; the signature keeps only the low ``bits`` of each.
    """

    def __init__(
        self, threshold: float, permutations: int = 192, bits: int = 2, seed: int = 0
    ):
        if (
            not 0 < threshold <= 1
            or bits not in (1, 2, 4, 8)
            or permutations * bits % 64
        ):
            raise ValueError(
                "need a threshold in (0, 1], and 1, 2, 4 or 8 bits that fill whole 64-bit words"
            )
        self.permutations, self.bits = permutations, bits
        layouts = [(rows, _bands_needed(threshold**rows)) for rows in range(1, 33)]
        feasible_layouts = [
            (rows, bands) for rows, bands in layouts if rows * bands <= permutations
        ]
        if not feasible_layouts:
            raise ValueError(
                f"{permutations} permutations are too few for the threshold {threshold}"
            )
        self.band_rows, self.bands = max(feasible_layouts)
        self._multipliers = (
            np.random.default_rng(seed).integers(
                1 << 64, size=permutations, dtype=np.uint64
            )
            | 1
        )
        self._chance = 0.5**bits
        match_probability = self._chance + (1 - self._chance) * threshold
        standard_error = sqrt(
            match_probability * (1 - match_probability) / permutations
        ) / (1 - self._chance)
        self.cutoff = threshold - _SAFETY_SIGMAS * standard_error - 2 / permutations
        """Minimum estimated similarity for a pair to qualify for an exact comparison."""

    def minima(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash value for each permutation over a set of 64-bit shingle hashes."""
        minhashes = np.full(self.permutations, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = (
                self._multipliers[:, None]
                * shingles[start : start + _SHINGLE_BATCH_SIZE]
            )
            np.minimum(minhashes, permuted.min(axis=1), out=minhashes)
        # Multiplication only propagates entropy to higher bits, so XOR the high half into the low bits.
        return minhashes ^ (minhashes >> 32)

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per LSH band for each row of MinHash values."""
        banded = minhashes[:, : self.bands * self.band_rows].reshape(
            len(minhashes), self.bands, self.band_rows
        )
        return combine_hashes(banded.transpose(2, 0, 1)).view(np.int64)

    def pack(self, minhashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each row of MinHash values into 64-bit words."""
        low_bits = (minhashes & ((1 << self.bits) - 1)).reshape(
            len(minhashes), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            low_bits << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity from packed signatures, correcting for random collisions in the low bits."""
        mismatches = left ^ right
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            mismatches |= mismatches >> shift
        low_bit_mask = np.uint64(((1 << 64) - 1) // ((1 << self.bits) - 1))
        match_rate = (
            1
            - np.bitwise_count(mismatches & low_bit_mask).sum(axis=-1)
            / self.permutations
        )
        return (match_rate - self._chance) / (1 - self._chance)


def _bands_needed(collision_probability: float) -> int:
    return (
        1
        if collision_probability == 1
        else ceil(
            log(MAX_FALSE_NEGATIVE_RATE) / min(np.log1p(-collision_probability), -1e-12)
        )
    )
