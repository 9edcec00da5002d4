"""SentencePiece models on the tokenizers library.

The model file is parsed and rebuilt: its normaliser, the mark for spaces, the
scores or merge order of its pieces and the byte fallback. Whole texts are then
encoded and decoded in batches on several threads, and the ids of frequent words
are remembered. Every text, or each of its words once, also goes through the
SentencePiece library itself, to verify that both agree.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as messages
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from tablewatch.llm.common import small_batches
from tablewatch.llm.piece_memo import MOST, PieceMemo, encode_pieces

#: Characters that are encoded at once. Longer texts are encoded in parts.
BLOCK_CHARS = 200_000
MARK = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def _merges(pieces: list[tuple[str, float]]) -> list[tuple[str, str]]:
    """All pairs of pieces that join into a piece, best score first."""
    known = {p for p, _ in pieces}
    pairs = [
        (-score, len(piece[:cut]), piece[:cut], piece[cut:])
        for piece, score in pieces
        for cut in range(1, len(piece))
        if piece[:cut] in known and piece[cut:] in known
    ]
    return [(a, b) for _, _, a, b in sorted(pairs)]


def build_tokenizer(model: bytes) -> Tokenizer:
    """A tokenizers.Tokenizer that encodes and decodes as the model does.

    Where a unigram model scores two ways to cut a text the same, such as a
    run of three spaces, the libraries may choose differently.
    """
    proto = messages.ModelProto.FromString(model)
    spec, pieces = proto.normalizer_spec, proto.pieces
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    bytes_too = proto.trainer_spec.byte_fallback
    if proto.trainer_spec.model_type == UNIGRAM:
        out = Tokenizer(models.Unigram([(p.piece, p.score) for p in pieces], unknown, bytes_too))
    elif proto.trainer_spec.model_type == BPE:
        usable = [(p.piece, p.score) for p in pieces if p.type in (NORMAL, USER_DEFINED)]
        vocabulary = {p.piece: i for i, p in enumerate(pieces)}
        out = Tokenizer(models.BPE(vocabulary, _merges(usable), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=bytes_too))
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = [normalizers.Precompiled(spec.precompiled_charsmap)] if spec.precompiled_charsmap else []
    if spec.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if spec.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARK)])
    strip = [decoders.Strip(" ", 1, 0)] if spec.add_dummy_prefix else []
    # Fused first, as the other steps are then taken once per text.
    out.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse(), decoders.Replace(MARK, " "), *strip])
    return out


class PieceCodec:
    """Encodes and decodes batches of texts with one model. The ids of up to
    ``remembered`` words, and as many older ones, are kept (0: none)."""

    def __init__(self, model: bytes, remembered: int = MOST) -> None:
        proto = messages.ModelProto.FromString(model)
        self.tokenizer = build_tokenizer(model)
        self.normalize = self.tokenizer.normalizer.normalize_str
        spec = proto.normalizer_spec
        if not spec.precompiled_charsmap and not spec.remove_extra_whitespaces:
            # Only space marks are left to set, which strings do faster.
            self.normalize = lambda text: (" " * spec.add_dummy_prefix + text).replace(" ", MARK)
        self.tokenizer.normalizer = None
        self.judge = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Between a character and a space mark a long text can be cut, if no
        # piece reaches across.
        usable = (p.piece for p in proto.pieces if p.type in (NORMAL, USER_DEFINED))
        across = any(MARK in p.lstrip(MARK) for p in usable)
        self.part_chars = None if across else BLOCK_CHARS // 10
        sizes = {NORMAL: lambda p: len(p.encode()), USER_DEFINED: lambda p: len(p.encode()), BYTE: lambda p: 1}
        self.token_bytes = np.array([sizes.get(p.type, lambda p: 0)(p.piece) for p in proto.pieces], np.int64)
        # A text is put together from its words, if only spaces are changed.
        plain = spec.add_dummy_prefix and not spec.precompiled_charsmap and not spec.remove_extra_whitespaces
        self.by_word = bool(remembered and self.part_chars and plain)
        # Keys are words without the space mark before them.
        self.words = PieceMemo(lambda word: self._ids([MARK + word])[0].tobytes(), remembered)
        #: Words for which the SentencePiece library gives other ids.
        self.disputed: set[str] = set()

    def _parts(self, text: str) -> list[str]:
        parts = []
        while self.part_chars and len(text) > self.part_chars:
            end = text.find(MARK, self.part_chars)
            while end > 0 and text[end - 1] == MARK:
                end = text.find(MARK, end + 1)
            if end < 0:
                break
            parts.append(text[:end])
            text = text[end:]
        return [*parts, text]

    def _ids(self, parts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, "<u4") for x in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        """Encode and verify new words."""
        ids, counts = encode_pieces(self.tokenizer, self.token_bytes, [MARK + word for word in words])
        self.words.learn(words, ids, counts)
        ends = np.cumsum(counts).tolist()
        ids = ids.tolist()
        for word, theirs, start, end in zip(words, self.judge.encode(words), [0, *ends], ends):
            if theirs != ids[start:end]:
                self.disputed.add(word)

    def encode_verified(self, texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """The ids of each text, and whether the SentencePiece library gives
        the same. Texts with single spaces only are taken word by word, as no
        piece reaches across; others are encoded and verified whole."""
        normal = [self.normalize(text) if text else "" for text in texts]
        by_word = [self.by_word and bool(text) and MARK * 2 not in text and text[-1] != MARK for text in normal]
        cut = [text[1:].split(MARK) if words else self._parts(text) for text, words in zip(normal, by_word)]
        if new := self.words.unknown(pieces for pieces, words in zip(cut, by_word) if words):
            self._learn(new)
        others = iter(self._ids([part for parts, words in zip(cut, by_word) if not words for part in parts]))
        found = []
        for text, pieces, words in zip(texts, cut, by_word):
            if words:
                ids = np.frombuffer(b"".join(map(self.words.__getitem__, pieces)), "<u4")
                found.append((ids, not self.disputed or self.disputed.isdisjoint(pieces)))
            else:
                ids = np.concatenate([next(others) for _ in pieces])
                found.append((ids, self.judge.encode(text) == ids.tolist()))
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        return [ids for ids, _ in self.encode_verified(texts)]

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


def _blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts, a few at a time; null counts as empty."""
    block, size = [], 0
    for text in texts:
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


_CODECS: dict[tuple[str, int], PieceCodec] = {}


def encode_and_decode(docs: DataFrame, model_path: str, text_col: str = "text", threads: int = 2, remembered: int = MOST) -> F.Column:
    """A column of ``docs``: a struct of the text's ``ids``, the text
    ``decoded`` from them, and ``agrees``, whether the SentencePiece library
    gives the same ids.

    Null and empty texts have no ids. The model file must lie at
    ``model_path`` on every executor; ``threads`` are used in each task.
    Each Python worker remembers the ids of ``remembered`` words and as many
    older ones, at about 200 bytes a word; 0 saves that memory.
    """
    small_batches(docs.sparkSession)

    @F.arrow_udf("ids array<int>, decoded string, agrees boolean")
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if (key := (model_path, remembered)) not in _CODECS:
            os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "true")
            with open(model_path, "rb") as file:
                _CODECS[key] = PieceCodec(file.read(), remembered)
        codec = _CODECS[key]
        for texts in (block for batch in batches for block in _blocks(batch)):
            ids, agree = zip(*codec.encode_verified(texts))
            ends = np.cumsum([0, *map(len, ids)])
            flat = pa.array(np.concatenate(ids).astype(np.int32))
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat), pa.array(codec.decode(ids), pa.string()), pa.array(agree, pa.bool_())],
                names=["ids", "decoded", "agrees"],
            )

    return convert(F.col(text_col))
