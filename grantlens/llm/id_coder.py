"""Context-mixing arithmetic coder for blocks of token ids.

An id is coded bit by bit, highest first. Three predictions for each bit, given the id's bits so
far and none, one or two ids before it, are mixed with weights that adapt to how well each did,
and drive a binary arithmetic coder. Every block starts afresh, so all blocks of a call are coded
side by side as columns of numpy arrays. Only whole numbers are used: any machine decodes alike.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np

BLOCK_IDS = 1_024
ID_BITS = 17
_SLOT_BITS = 12
_RATE = 4
_LOGISTIC = np.round(4096 / (1 + np.exp(-np.arange(-2048, 2048) / 256))).clip(1, 4095).astype(np.int64)
_LOGIT = np.round(256 * np.log((np.arange(4096) + 0.5) / (4095.5 - np.arange(4096)))).astype(np.int64)


class _Mixer:
    """Predictions of all blocks' next bits."""

    def __init__(self, blocks: int) -> None:
        self.rows = np.arange(blocks) * (3 << _SLOT_BITS)
        self.chances = np.full(blocks * (3 << _SLOT_BITS), 1 << 15, np.uint16)
        self.weights = np.full((3, blocks), 24_000, np.int64)
        self.before = np.zeros((2, blocks), np.int64)

    def start(self) -> None:
        """Begin an id."""
        self.node = np.ones_like(self.rows)
        self.contexts = [0, self.before[0] * 0x2F0B4C47 + 1, (self.before[0] * 0x2F0B4C47 + self.before[1]) * 0x3C6EF372 + 2]

    def predict(self) -> np.ndarray:
        """Chance of a 1 in 4096ths, for every block."""
        self.slots = np.stack([self.rows + (k << _SLOT_BITS) + (((context + self.node) * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - _SLOT_BITS))
                               for k, context in enumerate(self.contexts)])
        self.logits = _LOGIT[self.chances[self.slots] >> 4]
        self.mixed = _LOGISTIC[((self.weights * self.logits).sum(0) >> 16).clip(-2048, 2047) + 2048]
        return self.mixed

    def learn(self, bit: np.ndarray) -> None:
        self.weights += self.logits * ((bit << 12) - self.mixed) >> 8
        chance = self.chances[self.slots].astype(np.int64)
        self.chances[self.slots] = chance + ((bit * 65_535 - chance) >> _RATE)
        self.node = self.node * 2 + bit

    def end(self) -> None:
        """End the id."""
        self.before = np.stack([self.node, self.before[0]])


def encode_blocks(ids: np.ndarray) -> list[bytes]:
    """Cut ids into blocks and code each: 4 bytes of count, 4 of the ids' crc32, then the code."""
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << ID_BITS:
        raise ValueError(f"ids must be from 0 to {(1 << ID_BITS) - 1}")
    counts = np.diff(np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids)))
    if not len(counts):
        return []
    columns = np.zeros((len(counts), counts.max()), np.int64)
    columns[np.arange(columns.shape[1]) < counts[:, None]] = ids
    blocks = len(counts)
    low, high = np.zeros(blocks, np.int64), np.full(blocks, 0xFFFFFFFF)
    out, size = np.zeros((blocks, 3 * columns.shape[1] + 64), np.uint8), np.zeros(blocks, np.int64)
    mixer = _Mixer(blocks)
    for column in columns.T:
        mixer.start()
        for shift in range(ID_BITS - 1, -1, -1):
            bit = column >> shift & 1
            middle = low + (high - low >> 12) * mixer.predict()
            high, low = np.where(bit, middle, high), np.where(bit, low, middle + 1)
            mixer.learn(bit)
            while len(ready := np.flatnonzero((low ^ high) < 1 << 24)):
                if size.max() + 8 > out.shape[1]:
                    out = np.pad(out, ((0, 0), (0, out.shape[1])))
                out[ready, size[ready]] = high[ready] >> 24
                size[ready] += 1
                low[ready] = low[ready] << 8 & 0xFFFFFFFF
                high[ready] = high[ready] << 8 & 0xFFFFFFFF | 0xFF
        mixer.end()
    coded = []
    for i, count in enumerate(counts.tolist()):
        check = crc32(columns[i, :count].astype("<u4").tobytes())
        coded.append(count.to_bytes(4, "little") + check.to_bytes(4, "little") + out[i, :size[i]].tobytes() + int(high[i]).to_bytes(4, "big"))
    return coded


def decode_blocks(coded: list[bytes]) -> np.ndarray:
    """All ids of the blocks in order. Raises ValueError if a block is damaged."""
    if not coded:
        return np.zeros(0, np.int64)
    counts = np.array([int.from_bytes(c[:4], "little") for c in coded])
    if counts.max() > BLOCK_IDS or min(map(len, coded)) < 12:
        raise ValueError("damaged block header")
    blocks = len(coded)
    data = np.zeros((blocks, max(map(len, coded)) + 8), np.int64)
    for i, c in enumerate(coded):
        data[i, :len(c) - 8] = np.frombuffer(c, np.uint8, offset=8)
    low, high = np.zeros(blocks, np.int64), np.full(blocks, 0xFFFFFFFF)
    value = (data[:, :4] << np.array([24, 16, 8, 0])).sum(1)
    place, columns = np.full(blocks, 4), np.zeros((blocks, counts.max()), np.int64)
    mixer = _Mixer(blocks)
    for k in range(columns.shape[1]):
        mixer.start()
        for _ in range(ID_BITS):
            middle = low + (high - low >> 12) * mixer.predict()
            bit = (value <= middle).astype(np.int64)
            high, low = np.where(bit, middle, high), np.where(bit, low, middle + 1)
            mixer.learn(bit)
            while len(ready := np.flatnonzero((low ^ high) < 1 << 24)):
                low[ready] = low[ready] << 8 & 0xFFFFFFFF
                high[ready] = high[ready] << 8 & 0xFFFFFFFF | 0xFF
                value[ready] = value[ready] << 8 & 0xFFFFFFFF | data[ready, np.minimum(place[ready], data.shape[1] - 1)]
                place[ready] += 1
        columns[:, k] = mixer.node - (1 << ID_BITS)
        mixer.end()
    for i, c in enumerate(coded):
        if crc32(columns[i, :counts[i]].astype("<u4").tobytes()) != int.from_bytes(c[4:8], "little"):
            raise ValueError(f"block {i} fails its checksum")
    return columns[np.arange(columns.shape[1]) < counts[:, None]]
