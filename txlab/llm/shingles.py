"""Word shingles of texts and their MinHash features."""

from __future__ import annotations

import hashlib

import numpy as np
import xxhash

from txlab.llm.text import lower_words

WIDTH = 5
_MIX = np.random.default_rng(7).integers(1, 2**63, (2, WIDTH), dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered for words met often."""

    def __init__(self, most: int = 1_000_000, longest: int = 64):
        self.most, self.longest = most, longest

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= self.longest:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value


def shingle_set(text: str | None, hashes: WordHashes) -> tuple[np.ndarray, bytes]:
    """The sorted 64-bit hashes of a text's distinct five-word shingles, and a digest of its words.

    A-Z count as lower case.  A shorter text is one shingle; a text without words has none.
    """
    words = lower_words(text)
    digest = hashlib.blake2b(b" ".join(words), digest_size=16).digest()
    if not words:
        return np.empty(0, np.uint64), digest
    if len(words) < WIDTH:
        return np.frombuffer(digest[:8], np.uint64), digest
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = len(h) - WIDTH + 1
    mixed = np.zeros(n, np.uint64)
    for i in range(WIDTH):
        mixed += (h[i : i + n] ^ (h[i : i + n] >> np.uint64(29))) * _MIX[0, i]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * _MIX[1, 0]), digest


class MinHasher:
    """MinHash samples of shingle sets, their band keys and their odd sketch."""

    def __init__(self, bands: int, rows: int, bits: int, seed: int = 11):
        random = np.random.default_rng(seed)
        n = bands * rows
        self.bands, self.rows, self.bits = bands, rows, bits
        self.a = (random.integers(0, 2**63, n, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)
        self.flip = random.integers(0, 2**63, n, dtype=np.uint64)
        self.key = (random.integers(0, 2**63, n, dtype=np.uint64) << np.uint64(1)) | np.uint64(1)

    def samples(self, shingles: np.ndarray) -> np.ndarray:
        """The least hash of the set under each of the hash functions; long sets go in parts."""
        least = np.full(len(self.a), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), 2048):
            part = shingles[at : at + 2048]
            np.minimum(least, ((part[None, :] ^ self.flip[:, None]) * self.a[:, None]).min(axis=1), out=least)
        return least

    def band_keys(self, samples: np.ndarray) -> np.ndarray:
        """One key per band, equal where all of the band's samples are."""
        mixed = (samples ^ (samples >> np.uint64(31))) * self.key
        keys = mixed.reshape(self.bands, self.rows).sum(axis=1, dtype=np.uint64) + np.arange(self.bands, dtype=np.uint64)
        return (keys ^ (keys >> np.uint64(33))).view(np.int64)

    def odd_sketch(self, samples: np.ndarray) -> np.ndarray:
        """For each bit the parity of the samples that fall on it.

        Sketches of two sets differ in few bits if few samples differ: equal ones cancel out.
        """
        place = ((samples ^ (samples >> np.uint64(30))) * self.key + self.flip) >> np.uint64(32)
        odd = np.bincount((place % np.uint64(self.bits)).astype(np.int64), minlength=self.bits) & 1
        return np.packbits(odd.astype(np.uint8)).view(np.int64)
