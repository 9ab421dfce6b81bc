"""Keyed permutations of a finite range, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from collections.abc import Sequence
from hashlib import blake2b, shake_256
from math import isqrt, prod

ROUNDS = 10


class Permutation:
    """A keyed permutation of ``range(size)`` for each size and tweak, with no fixed points when ``size > 1``.

    The Feistel network defines a secret cyclic order of the range, and each value maps to its successor.
    With ``inverse``, it maps to its predecessor.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key is empty")
        self._key = blake2b(key, digest_size=32).digest()
        self._step = -1 if inverse else 1

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute a value within ``range(size)``. Different tweaks give independent permutations."""
        position = self._walk(value, size, tweak, forwards=True)
        return self._walk((position + self._step) % size, size, tweak, forwards=False)

    def choices(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a tuple as a single mixed-radix number, keeping each value within its own domain."""
        rank = 0
        for value, domain in zip(values, domains, strict=True):
            rank = rank * len(domain) + domain.index(value)
        rank = self.number(rank, prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def _walk(self, value: int, size: int, tweak: str, forwards: bool) -> int:
        """Cycle-walk: apply the network on the smallest square domain covering the range until the value is in range."""
        modulus = isqrt(size - 1) + 1
        n_bytes = modulus.bit_length() // 8 + 1
        prefix = self._key + f"{tweak}:{size:x}:".encode()

        def round_function(round_index: int, half: int) -> int:
            return int.from_bytes(
                shake_256(
                    prefix + bytes([round_index]) + half.to_bytes(n_bytes)
                ).digest(n_bytes + 8)
            )

        while True:
            left, right = divmod(value, modulus)
            if forwards:
                for round_index in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            else:
                for round_index in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            value = left * modulus + right
            if value < size:
                return value
