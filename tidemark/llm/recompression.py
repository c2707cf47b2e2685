"""A run-length grammar of a sequence, made by recompression, and the common extensions it answers.

Two steps alternate until no symbol occurs twice. Block compression gives every
stretch of one repeated symbol a name. Pair compression puts each symbol on the
left or the right side and names every left symbol followed by a right one.
Where a name begins depends on the two symbols at that place alone, so equal
parts of the sequence get equal names but for a few at their edges. Two
positions are therefore compared name by name, over long equal parts in a
number of steps that grows with the logarithm of their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Level:
    symbols: np.ndarray  # of this level
    heads: np.ndarray  # whether a name of the next level begins at the symbol
    into: np.ndarray  # place in the next level of the name that holds the symbol
    down: np.ndarray  # place here of each name of the next level, and the end
    blocks: bool  # the next level names stretches of one symbol, not pairs


class Grammar:
    """``symbols`` are numbers from 0; the first and the last one occur nowhere else."""

    def __init__(self, symbols: np.ndarray):
        self.levels: list[Level] = []
        unused = int(symbols.max()) + 1
        symbols = symbols.astype(np.int64)
        while np.bincount(symbols).max() > 1:
            blocks = len(self.levels) % 2 == 0
            heads = np.ones(len(symbols), bool)
            if blocks:
                heads[1:] = symbols[1:] != symbols[:-1]
            else:
                mixed = (symbols + len(self.levels)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                right = (mixed >> np.uint64(61)) % np.uint64(2) == 1
                heads[1:] = right[:-1] | ~right[1:]
            down = np.append(np.flatnonzero(heads), len(symbols))
            self.levels.append(Level(symbols, heads, np.cumsum(heads) - 1, down, blocks))
            sizes = np.diff(down)
            longer = np.flatnonzero(sizes > 1)
            first = symbols[down[longer]]
            second = sizes[longer] if blocks else symbols[down[longer] + 1]
            found, names = np.unique((first << 32) | second, return_inverse=True)
            symbols = symbols[down[:-1]]
            symbols[longer] = unused + names
            unused += len(found)

    def extension(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """How far the sequence reads the same from ``a`` on as from ``b`` on, or before both if ``back``.

        Each pair holds two different places.
        """
        x, y, side = a.copy(), b.copy(), int(back)

        def equal(level: Level, who: np.ndarray) -> np.ndarray:
            return level.symbols[x[who] - side] == level.symbols[y[who] - side]

        def advance(level: Level, who: np.ndarray) -> None:
            if not level.blocks:
                by = 1
            elif back:
                by = np.minimum(*(z[who] - level.down[level.into[z[who] - 1]] for z in (x, y)))
            else:
                by = np.minimum(*(level.down[level.into[z[who]] + 1] - z[who] for z in (x, y)))
            x[who] += by if not back else -by
            y[who] += by if not back else -by

        stopped, climbing = [], np.arange(len(a))
        for level in self.levels:
            ended, aligned, here = [], [], climbing
            while len(here):
                same = equal(level, here)
                ended.append(here[~same])
                here = here[same]
                both = level.heads[x[here]] & level.heads[y[here]]
                aligned.append(here[both])
                here = here[~both]
                advance(level, here)
            stopped.append(np.concatenate(ended) if ended else climbing)
            climbing = np.concatenate(aligned) if aligned else climbing
            x[climbing], y[climbing] = level.into[x[climbing]], level.into[y[climbing]]
            if not len(climbing):
                break
        falling = climbing
        for level, ended in zip(reversed(self.levels[: len(stopped)]), reversed(stopped), strict=True):
            x[falling], y[falling] = level.down[x[falling]], level.down[y[falling]]
            here = falling
            while len(here := here[equal(level, here)]):
                advance(level, here)
            falling = np.concatenate([falling, ended])  # the ended ones differ at once on this level
        return np.abs(x - a)
