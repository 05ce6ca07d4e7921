"""A run-length compressed Burrows-Wheeler index of many short strings.

The transform of strings that repeat each other has few runs of equal bytes. The
index keeps those runs and, for the first and last row of each, where in the text
it lies. Patterns are then read backwards, many side by side: while the byte before
the current match continues it, the match grows; otherwise it moves to the nearest
row above or below that does continue it, whichever shares more with the pattern.
"""

from __future__ import annotations

import numpy as np

# Ends each string. UTF-8 text never has this byte.
END = 0xFF


class RunIndex:
    """Index of ``strings``, none of which is longer than ``longest`` bytes.

    Matches are measured up to 127 bytes."""

    def __init__(self, strings: list[bytes], longest: int):
        self.text = text = np.frombuffer(b"".join(s + bytes([END]) for s in strings), np.uint8)
        self.starts = np.cumsum([0] + [len(s) + 1 for s in strings])[:-1]
        n = len(text)
        ends = np.flatnonzero(text == END)
        string = np.repeat(np.arange(len(strings)), np.diff(ends, prepend=-1))
        room = ends[string] - np.arange(n)

        # Order suffixes by their first 8 bytes, then 16 and so on; equal strings by their place in the text.
        padded = np.concatenate([text, np.zeros(8, np.uint8)])
        head = np.lib.stride_tricks.sliding_window_view(padded, 8)[:n].copy().view(">u8").ravel().astype(np.uint64)
        cut = (8 * np.maximum(7 - room, 0)).astype(np.uint64)
        self.head = head >> cut << cut
        order, rank = self._ranked(self.head)
        self.ranks, width = {8: rank}, 8
        while width <= longest:
            later = np.where(room >= width, rank[np.minimum(np.arange(n) + width, n - 1)], string)
            order, rank = self._ranked(rank.astype(np.uint64) << np.uint64(32) | later.astype(np.uint64))
            width *= 2
            self.ranks[width] = rank

        before = text[order - 1]
        self.run_start = np.flatnonzero(np.diff(before, prepend=np.int16(-1).astype(np.int16)))
        self.run_byte = before[self.run_start]
        run_end = np.append(self.run_start[1:], n) - 1
        self.first_at, self.last_at = order[self.run_start], order[run_end]  # the samples
        # Where the rows of each run go when their byte is put in front.
        size = run_end + 1 - self.run_start
        by_byte = np.argsort(self.run_byte, kind="stable")
        self.goes_to = np.empty(len(size), np.int64)
        self.goes_to[by_byte] = np.cumsum(size[by_byte]) - size[by_byte]
        self.runs_of = by_byte
        self.key_of = self.run_byte[by_byte].astype(np.int64) * (len(size) + 1) + by_byte
        self.order = order

    @staticmethod
    def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys)
        ordered = keys[order]
        rank = np.empty(len(keys), np.uint32)
        rank[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
        return order, rank

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the texts from ``a`` and from ``b`` share, 127 at most."""
        total = np.zeros(len(a), np.int64)
        last = len(self.text) - 1
        for width in (64, 32, 16, 8):
            if width in self.ranks:
                same = self.ranks[width][np.minimum(a + total, last)] == self.ranks[width][np.minimum(b + total, last)]
                total += width * same
        differ = self.head[np.minimum(a + total, last)] ^ self.head[np.minimum(b + total, last)]
        return total + np.where(differ == 0, 7, 7 - np.log2(np.maximum(differ, 1).astype(np.float64)).astype(np.int64) // 8)

    def earliest(self, length: int) -> np.ndarray:
        """For each place in the text, the first place with the same ``length`` bytes."""
        new = np.concatenate([[True], self.shared(self.order[1:], self.order[:-1]) < length])
        first = np.minimum.reduceat(self.order, np.flatnonzero(new))
        out = np.empty(len(self.order), np.int64)
        out[self.order] = first[np.cumsum(new) - 1]
        return out

    def matching_statistics(self, patterns: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """For each place of each pattern the length of the longest match that
        starts there, and one place in the text that has it. Rows are patterns,
        columns the distance from their end, from 0."""
        sizes = np.array([len(p) for p in patterns])
        longest = int(sizes.max())
        joined = np.frombuffer(b"".join(patterns), np.uint8)
        ends = np.cumsum(sizes)
        length, place = np.zeros((2, longest, len(patterns)), np.int64)
        run, row = np.zeros(len(patterns), np.int64), np.zeros(len(patterns), np.int64)
        at, size = np.full(len(patterns), self.first_at[0]), np.zeros(len(patterns), np.int64)
        for step in range(longest):
            live = np.flatnonzero(sizes > step)
            byte = joined[ends[live] - 1 - step]
            off = np.flatnonzero(self.run_byte[run[live]] != byte)
            if len(off):
                who, wanted = live[off], byte[off].astype(np.int64)
                # The nearest runs of the wanted byte above and below.
                down = np.searchsorted(self.key_of, wanted * (len(self.run_start) + 1) + run[who])
                above, below = self.runs_of[np.maximum(down - 1, 0)], self.runs_of[np.minimum(down, len(self.runs_of) - 1)]
                share = [np.where(self.run_byte[r] == wanted, self.shared(sample[r], at[who]), -1)
                         for r, sample in ((above, self.last_at), (below, self.first_at))]
                up = share[0] >= share[1]
                run[who] = np.where(up, above, below)
                at[who] = np.where(up, self.last_at[above], self.first_at[below])
                row[who] = np.where(up, np.append(self.run_start[1:], len(self.text))[above] - 1, self.run_start[below])
                size[who] = np.minimum(size[who], np.maximum(*share))
            # A byte that the text lacks would leave size at -1; the match then starts anew.
            row[live] = self.goes_to[run[live]] + row[live] - self.run_start[run[live]]
            run[live] = np.searchsorted(self.run_start, row[live], "right") - 1
            at[live] -= 1
            size[live] = np.minimum(size[live] + 1, 127)
            length[step, live], place[step, live] = size[live], at[live]
        return length.T, place.T
