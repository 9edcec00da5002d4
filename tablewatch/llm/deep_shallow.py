"""Suffix sorting in two steps, deep and shallow.

Many suffixes differ early, and comparing them by a few bytes at a time is
cheap: multikey quicksort does that to a shallow depth. What is still tied then
tends to agree for long, so a blind trie orders it. The trie looks only at the
bytes where suffixes part, and compares each new one in full just once.
"""

from __future__ import annotations

import numpy as np

#: Bytes by which the quicksort orders before the tries take over.
SHALLOW = 16


def _trie_order(texts: list[bytes]) -> list[int]:
    """Positions of ``texts``, all of one size, in ascending order."""
    numbers, size = [int.from_bytes(t) for t in texts], len(texts[0])
    # A leaf lists equal texts; a branch is the depth where its texts part and
    # a child for each byte there.
    root: list[int] | tuple[int, dict] = [0]
    for i in range(1, len(texts)):
        text, node = texts[i], root
        while isinstance(node, tuple):
            node = node[1].get(text[node[0]]) or next(iter(node[1].values()))
        differ = numbers[i] ^ numbers[node[0]]
        if not differ:
            node.append(i)
            continue
        depth = size - (differ.bit_length() + 7) // 8
        other, node, above = texts[node[0]][depth], root, None
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node[1], node[1][text[node[0]]]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][text[depth]] = [i]
            continue
        branch = (depth, {other: node, text[depth]: [i]})
        if above is None:
            root = branch
        else:
            above[next(k for k, v in above.items() if v is node)] = branch
    out, todo = [], [root]
    while todo:
        node = todo.pop()
        if isinstance(node, tuple):
            todo += [node[1][k] for k in sorted(node[1], reverse=True)]
        else:
            out += node
    return out


def suffix_order(texts: np.ndarray) -> np.ndarray:
    """The order that sorts the rows of ``texts``, a matrix of bytes."""
    width = -(-max(texts.shape[1], 1) // 8) * 8
    padded = np.zeros((len(texts), width), np.uint8)
    padded[:, : texts.shape[1]] = texts
    words = padded.view(">u8").astype(np.uint64)
    order, tied, group = np.arange(len(texts)), np.arange(len(texts)), np.zeros(len(texts), np.int64)
    for at in range(min(SHALLOW // 8, words.shape[1])):
        # ``tied`` are the places in ``order`` that still have equals.
        rows = order[tied]
        by = np.lexsort((words[rows, at], group))
        order[tied] = rows = rows[by]
        word, group = words[rows, at], group[by]
        new = np.ones(len(rows), bool)
        new[1:] = (word[1:] != word[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new)
        more = np.bincount(group)[group] > 1
        tied, group = tied[more], group[more]
    for places in np.split(tied, np.flatnonzero(np.diff(group)) + 1) if len(tied) else []:
        rows = order[places]
        order[places] = rows[_trie_order([r.tobytes() for r in padded[rows]])]
    return order


def groups_by_depth(texts: np.ndarray, sizes: np.ndarray):
    """A function from a depth to a number for every row of ``texts``, which
    rows that agree up to that depth share. Bytes from ``sizes`` on are 0, and
    a row has a meaningful number only up to its own size, 255 at most."""
    # Of rows that are equal but for their ends, the shortest comes first.
    order = suffix_order(np.column_stack([texts, sizes.astype(np.uint8)]))
    ordered, short = texts[order], np.minimum(sizes[order][1:], sizes[order][:-1])
    differ = ordered[1:] != ordered[:-1]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), texts.shape[1])
    common = np.minimum(common, short)

    def groups(depth: int) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        out[order[1:]] = np.cumsum(common < depth)
        return out

    return groups
