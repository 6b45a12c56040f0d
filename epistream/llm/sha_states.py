"""SHA-256 over many short messages at once, with states that can be kept and resumed.

Digests travel as hex text, whose 64 characters are exactly one block of SHA-256.
So the state after any number of digests is eight words that can be stored, copied
and continued later, which hash objects don't allow. States and digests are arrays of
eight rows, with one column for each message.
"""

from __future__ import annotations

import numpy as np


def _primes(count: int) -> list[int]:
    found: list[int] = []
    number = 2
    while len(found) < count:
        if all(number % p for p in found):
            found.append(number)
        number += 1
    return found


def _root_fraction(number: int, power: int) -> int:
    """The first 32 binary places of the number's square or cube root."""
    low, high = 0, 1 << 40
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if middle**power <= number << 32 * power else (low, middle)
    return low & 0xFFFFFFFF


START = np.array([[_root_fraction(p, 2)] for p in _primes(8)], np.uint32)
_ROUNDS = np.array([_root_fraction(p, 3) for p in _primes(64)], np.uint32)


def _turned(x: np.ndarray, by: int) -> np.ndarray:
    return (x >> np.uint32(by)) | (x << np.uint32(32 - by))


def absorbed(state: np.ndarray, block: np.ndarray) -> np.ndarray:
    """The states after one more block of sixteen words each."""
    words = list(block)
    for i in range(16, 64):
        near, far = words[i - 2], words[i - 15]
        words.append(words[i - 16] + words[i - 7]
                     + (_turned(far, 7) ^ _turned(far, 18) ^ (far >> np.uint32(3)))
                     + (_turned(near, 17) ^ _turned(near, 19) ^ (near >> np.uint32(10))))
    a, b, c, d, e, f, g, h = state
    for word, constant in zip(words, _ROUNDS):
        first = (h + (_turned(e, 6) ^ _turned(e, 11) ^ _turned(e, 25)) + (g ^ (e & (f ^ g)))
                 + (word + constant))
        second = (_turned(a, 2) ^ _turned(a, 13) ^ _turned(a, 22)) + ((a & b) | (c & (a | b)))
        a, b, c, d, e, f, g, h = first + second, a, b, c, d + first, e, f, g
    return state + np.stack([a, b, c, d, e, f, g, h])


def hex_block(digests: np.ndarray) -> np.ndarray:
    """Digests as the block that their hex text fills."""
    halves = np.stack([digests >> np.uint32(16), digests & np.uint32(0xFFFF)], axis=1).reshape(16, -1)
    digits = np.zeros_like(halves)
    for place in range(4):
        digits |= (halves >> np.uint32(4 * place) & np.uint32(15)) << np.uint32(8 * place)
    letters = (digits + np.uint32(0x06060606)) >> np.uint32(4) & np.uint32(0x01010101)
    return digits + np.uint32(0x30303030) + letters * np.uint32(ord("a") - ord("9") - 1)


def finished(state: np.ndarray, absorbed_digests: np.ndarray) -> np.ndarray:
    """The digests of messages that consist of so many digests each."""
    padding = np.zeros((16, state.shape[1]), np.uint32)
    padding[0] = 1 << 31
    padding[15] = absorbed_digests * 512
    return absorbed(state, padding)


def from_bytes(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">u4").astype(np.uint32).reshape(-1, 8).T


def to_bytes(digests: np.ndarray) -> list[bytes]:
    data = digests.T.astype(">u4").tobytes()
    return [data[at:at + 32] for at in range(0, len(data), 32)]
