"""Finding and removing benchmark passages in training documents.

The normalised words of all benchmark items form one generalised suffix
automaton. Every document's words stream through it once; at each word the
automaton knows the longest passage of any item that ends there, and so which
windows (runs of item words) the document holds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewatch.llm.common import fresh, utf8
from tablewatch.sources.tables import stored

#: ASCII letters and digits and every other character beyond ASCII make words.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_TO_WORDS = bytes(
    ord(chr(c).lower()) if chr(c).isascii() and chr(c).isalnum() else c if c >= 0x80 else 0x20 for c in range(256)
)
#: Item words in one automaton, about half a GB of memory in each Python
#: worker. A larger benchmark takes several passes over the documents.
WORDS_PER_PASS = 1_000_000


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_TO_WORDS).split()


class PassageIndex:
    """A generalised suffix automaton over the words of items.

    State 0 is the empty passage. A state stands for passages that end at the
    same places of the items; ``longest`` is the length of its longest one
    and ``shorter`` the state of the next shorter suffixes.
    """

    def __init__(self, window: int) -> None:
        self.window = window
        self.follow: list[dict[bytes, int]] = [{}]
        self.shorter = [-1]
        self.longest = [0]
        #: Windows that end in a state: their length and items.
        self.windows: list[dict[int, set[int]] | None] = [None]
        #: The state itself or the nearest shorter one with windows, else 0.
        self.nearest: list[int] = [0]
        self._seen: list[tuple[int, int, int]] = []

    def _state(self, follow: dict[bytes, int], shorter: int, longest: int) -> int:
        self.follow.append(follow)
        self.shorter.append(shorter)
        self.longest.append(longest)
        return len(self.follow) - 1

    def _extend(self, last: int, word: bytes) -> int:
        """The state of the passage of ``last`` with ``word`` behind it."""
        length, known = self.longest[last] + 1, self.follow[last].get(word)
        if known is not None and self.longest[known] == length:
            return known
        new = None if known is not None else self._state({}, 0, length)
        at = last
        while new is not None and at >= 0 and word not in self.follow[at]:
            self.follow[at][word] = new
            at = self.shorter[at]
        if at < 0:
            return new
        target = self.follow[at][word]
        if self.longest[target] != self.longest[at] + 1:
            part = self._state(dict(self.follow[target]), self.shorter[target], self.longest[at] + 1)
            self.shorter[target] = part
            while at >= 0 and self.follow[at].get(word) == target:
                self.follow[at][word] = part
                at = self.shorter[at]
            target = part
        if new is None:
            return target
        self.shorter[new] = target
        return new

    def add(self, item: int, words: list[bytes]) -> None:
        last = 0
        for n, word in enumerate(words, 1):
            last = self._extend(last, word)
            if n >= self.window or n == len(words):
                self._seen.append((last, min(n, self.window), item))

    def close(self) -> PassageIndex:
        """Attach the windows to their states, after the last item."""
        self.windows = [None] * len(self.follow)
        for state, length, item in self._seen:
            while self.longest[self.shorter[state]] >= length:
                state = self.shorter[state]
            found = self.windows[state] = self.windows[state] or {}
            found.setdefault(length, set()).add(item)
        self.nearest = [0] * len(self.follow)
        for state in sorted(range(1, len(self.follow)), key=self.longest.__getitem__):
            self.nearest[state] = state if self.windows[state] else self.nearest[self.shorter[state]]
        self._seen = []
        return self

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """The runs of words (start, end) inside any window, and the items of
        the windows found."""
        follow, shorter, longest, nearest = self.follow, self.shorter, self.longest, self.nearest
        runs: list[tuple[int, int]] = []
        items: set[int] = set()
        state = length = 0
        for at, word in enumerate(words, 1):
            step = follow[state].get(word)
            if step is None:
                while state and step is None:
                    state = shorter[state]
                    step = follow[state].get(word)
                length = longest[state]
                if step is None:
                    continue
            state = step
            length += 1
            hit = nearest[state]
            if hit:
                cover = 0
                while hit:
                    for size, owners in self.windows[hit].items():
                        if size <= length:
                            cover = max(cover, size)
                            items |= owners
                    hit = nearest[shorter[hit]]
                if cover:
                    begin = at - cover
                    while runs and runs[-1][1] >= begin:
                        begin = min(begin, runs.pop()[0])
                    runs.append((begin, at))
        return runs, items


def passage_indexes(items: DataFrame, id_col: str, text_col: str, window: int, words_per_pass: int) -> Iterator[PassageIndex]:
    """Indexes over all items, of about ``words_per_pass`` words each; only
    one is in the driver's memory at a time."""
    index, n = PassageIndex(window), 0
    rows = items.select(id_col, F.col(text_col).cast("binary")).where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull())
    for item, text in rows.toLocalIterator():
        if n and n + len(words := words_of(bytes(text))) > words_per_pass:
            yield index.close()
            index, n = PassageIndex(window), 0
        words = words_of(bytes(text))
        index.add(item, words)
        n += len(words)
    yield index.close()


def _matches(index: Broadcast):
    @F.arrow_udf("n_words long, n_hit long, runs array<int>, items array<long>")
    def matches(texts: pa.Array, runs: pa.Array, items: pa.Array) -> pa.Array:
        found = index.value
        sizes, hits, all_runs, all_items = [], [], [], []
        for text, old, known in zip(utf8(texts), runs.to_pylist(), items.to_pylist()):
            words = words_of(text)
            new, owners = found.scan(words)
            new = merged(new, old)
            sizes.append(len(words))
            hits.append(sum(end - begin for begin, end in new))
            all_runs.append([x for run in new for x in run])
            all_items.append(sorted(owners | set(known or ())))
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes, pa.int64()),
                pa.array(hits, pa.int64()),
                pa.array(all_runs, pa.list_(pa.int32())),
                pa.array(all_items, pa.list_(pa.int64())),
            ],
            names=["n_words", "n_hit", "runs", "items"],
        )

    # So marked, Spark evaluates it once, before any filter that reads it.
    return matches.asNondeterministic()


def merged(runs: list[tuple[int, int]], flat: list[int] | None) -> list[tuple[int, int]]:
    """``runs`` and the runs of an earlier pass, joined where they touch."""
    if not flat:
        return runs
    out: list[tuple[int, int]] = []
    for begin, end in sorted([*runs, *zip(flat[::2], flat[1::2])]):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    window: int = 10,
    words_per_pass: int = WORDS_PER_PASS,
) -> tuple[DataFrame, str]:
    """``docs`` with one more column, and its name: a struct of ``n_words``,
    ``n_hit`` (words inside a window), ``runs`` (start and end, in words, of every run inside a window, one
    after another) and ``items`` (ids of the items whose windows occur).

    Words are runs of ASCII letters and digits and of characters beyond
    ASCII, A-Z as lower case. A window is ``window`` consecutive words of an
    item; an item with fewer words is one window, one without words none. A
    null text has no words. Items without id or text are left out. Items of
    the same id count as one.
    """
    spark, name = docs.sparkSession, fresh(docs, "overlap")
    runs, items = F.lit(None).cast("array<int>"), F.lit(None).cast("array<long>")
    for n, index in enumerate(passage_indexes(benchmark, item_id_col, item_text_col, window, words_per_pass)):
        if n:
            docs = stored(docs, "benchmark_overlap")
            runs, items = F.col(f"{name}.runs"), F.col(f"{name}.items")
        docs = docs.withColumn(name, _matches(spark.sparkContext.broadcast(index))(F.col(text_col), runs, items))
    return docs, name


@F.arrow_udf(StringType())
def _cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
    """The texts without the runs of words given."""
    out = []
    for text, flat in zip(texts.cast(pa.binary()).to_pylist(), runs.to_pylist()):
        if text and flat:
            spans = [m.span() for m in WORD.finditer(text)]
            kept, at = [], 0
            for begin, end in zip(flat[::2], flat[1::2]):
                kept.append(text[at : spans[begin][0]])
                at = spans[end - 1][1]
            text = b"".join([*kept, text[at:]])
        out.append(text)
    return pa.array(out, pa.binary()).cast(pa.string())


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = 10, max_coverage: float = 0.5
) -> DataFrame:
    """``docs`` without benchmark passages: the matched words are cut out of
    the text, and documents of which more than the share ``max_coverage`` of
    the words matches go altogether. Clean documents, null and empty texts
    stay as they are, and so do the columns."""
    found, name = benchmark_overlap(docs, benchmark, text_col, window=window)
    runs = F.col(f"{name}.runs")
    text = F.when(F.size(runs) > 0, _cut(F.col(text_col), runs)).otherwise(F.col(text_col))
    kept = found.where(F.col(f"{name}.n_hit") <= max_coverage * F.col(f"{name}.n_words"))
    return kept.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
