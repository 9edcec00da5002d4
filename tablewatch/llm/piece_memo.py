"""Encoding each text piece once, as natural text repeats most of them."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain, filterfalse

import numpy as np
from tokenizers import Tokenizer

#: Pieces in each of a memo's two generations, about 200 bytes a piece.
MOST = 700_000
#: Pieces that are joined and encoded as one text.
JOINED = 250


def encode_pieces(tokenizer: Tokenizer, token_bytes: np.ndarray, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces in a row, and how many each piece has.

    The tokenizer must cut between any two of the pieces, so many are encoded
    as one text, which is several times faster. ``token_bytes`` holds the UTF-8
    bytes that each id stands for (0: not known) and tells where a piece ends;
    where it can't, the pieces are encoded one by one.
    """
    groups = [pieces[at : at + JOINED] for at in range(0, len(pieces), JOINED)]
    ids, counts = [np.empty(0, "<u4")], [np.empty(0, np.int64)]
    for group, found in zip(groups, tokenizer.encode_batch_fast(["".join(g) for g in groups], add_special_tokens=False)):
        ids.append(np.array(found.ids, "<u4"))
        sizes = token_bytes[ids[-1]]
        token_ends, piece_ends = np.cumsum(sizes), np.cumsum([len(p.encode()) for p in group])
        last = np.searchsorted(token_ends, piece_ends)
        if sizes.all() and token_ends[-1:] == piece_ends[-1] and (token_ends[last] == piece_ends).all():
            counts.append(np.diff(last, prepend=-1))
        else:
            single = [np.array(x.ids, "<u4") for x in tokenizer.encode_batch_fast(group, add_special_tokens=False)]
            ids[-1] = np.concatenate(single)
            counts.append(np.array(list(map(len, single)), np.int64))
    return np.concatenate(ids), np.concatenate(counts)


class PieceMemo(dict):
    """Piece -> its ids as little-endian 32-bit integers. An unknown piece is
    encoded when it is asked for. A full memo becomes the older generation,
    from which only pieces that are asked for again come back."""

    def __init__(self, encode: Callable[[str], bytes], most: int = MOST) -> None:
        super().__init__()
        self.encode, self.most = encode, most
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        self[piece] = ids = self.encode(piece) if ids is None else ids
        return ids

    def unknown(self, texts: Iterable[list[str]]) -> list[str]:
        """The distinct pieces of the texts that are not remembered."""
        new = set(filterfalse(self.__contains__, chain.from_iterable(texts)))
        return list(filterfalse(self.older.__contains__, new))

    def learn(self, pieces: list[str], ids: np.ndarray, counts: np.ndarray) -> None:
        """Take in unknown pieces, as ``encode_pieces`` returns their ids."""
        if len(self) + len(pieces) > self.most:
            self.older = dict(self)
            self.clear()
        data, ends = ids.tobytes(), (4 * np.cumsum(counts)).tolist()
        self.update(zip(pieces, [data[start:end] for start, end in zip([0, *ends], ends)]))
