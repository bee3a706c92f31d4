"""Byte-pair encoding and decoding of documents as a streaming transducer.

The encoder reads a piece of text from left to right and emits a token as soon as no later
byte can change it. How many bytes that takes follows from the merge list alone
(:func:`sufficient_lookahead`), so the memory needed does not grow with the piece. The
decoder turns tokens into bytes and bytes into characters, and holds back only the bytes of
an unfinished character.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# How byte-level vocabularies cut text into pieces; no token reaches beyond a piece.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same for texts without characters beyond U+024F, with their letters, numbers and spaces spelt
# out: the standard library's engine needs half the time, but knows no Unicode categories.
_LETTERS, _NUMBERS, _SPACES = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", "\t-\r \x85\xa0"
LATIN_PIECES = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTERS}]+| ?[{_NUMBERS}]+| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+"
)
_BEYOND_LATIN = re.compile("[^\x00-ɏ]")
CACHED_PIECES = 400_000  # pieces remembered by one worker
CACHED_LENGTH = 48  # longer pieces seldom come again
STEP = 256  # bytes read at a time beyond the lookahead


def cut(text: str) -> list[str]:
    """The pieces of ``text``."""
    return (PIECES if _BEYOND_LATIN.search(text) else LATIN_PIECES).findall(text)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others follow from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def sufficient_lookahead(merges: list[tuple[int, int, int]], lengths: dict[int, int]) -> int:
    """How far before the end of the bytes read so far a token is certain to be final.

    ``merges`` holds (left, right, result) in order of priority. A missing later byte can
    prevent or cause a merge of ``left`` with a token that touches it; that changes what
    stands where ``left`` began, which can touch a merge of lower priority further left, and
    so on. The longest such chain bounds the distance. A merge continues a chain if its right
    token begins with the left token of the merge before.
    """
    first: dict[int, int] = {}
    reach: dict[int, int] = {}  # longest chain that ends in a merge with this left token
    longest = 0
    for left, right, result in merges:
        first[result] = left
        before, begins = 0, right
        while begins is not None:
            before = max(before, reach.get(begins, 0))
            begins = first.get(begins)
        chain = lengths[left] + before
        reach[left] = max(reach.get(left, 0), chain)
        longest = max(longest, chain)
    return longest


class _PieceTokens(dict):
    """Encoded pieces by their text; unknown ones are encoded when first asked for."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self.encode(piece.encode("utf-8"))
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class BytePairCoder:
    """Encoder and decoder for a byte-level vocabulary given as a tokenizer file's text."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocabulary = spec["model"]["vocab"]
        symbols = byte_symbols()
        self.token_bytes = {i: bytes(symbols[c] for c in token) for token, i in vocabulary.items()}
        self.byte_ids = [0] * 256
        for i, token in self.token_bytes.items():
            if len(token) == 1:
                self.byte_ids[token[0]] = i
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.ranks = {(a, b): rank for rank, (a, b, _) in reversed(list(enumerate(merges)))}
        self.results = [result for _, _, result in merges]
        self.lookahead = sufficient_lookahead(merges, {i: len(t) for i, t in self.token_bytes.items()})
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.token_bytes |= {i: text.encode("utf-8") for text, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")")
        self.pieces = _PieceTokens(lambda piece: np.array(list(self.stream(piece)), dtype="<u4").tobytes())

    def merge(self, ids: list[int]) -> list[int]:
        """Apply the merges to a few tokens: always the best pair, the leftmost first."""
        rank, none = self.ranks.get, len(self.results)
        ranks = [rank(pair, none) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < none:
            i = ranks.index(best)
            ids[i : i + 2] = [self.results[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), none)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), none)
        return ids

    def stream(self, piece: bytes) -> Iterator[int]:
        """Tokens of one piece, each as soon as it is final."""
        start, end = 0, 0
        while end < len(piece):
            end = min(max(end, start + self.lookahead) + STEP, len(piece))
            at = start
            for token in self.merge([self.byte_ids[b] for b in piece[start:end]]):
                at += len(self.token_bytes[token])
                if end < len(piece) and at > end - self.lookahead:
                    break
                yield token
                start = at

    def encode(self, text: str) -> bytes:
        """The text's token ids as little-endian unsigned 32-bit integers."""
        if not any(token in text for token in self.special):
            return b"".join(map(self.pieces.__getitem__, cut(text)))
        return b"".join(
            np.array([self.special[part]], dtype="<u4").tobytes()
            if part in self.special
            else b"".join(map(self.pieces.__getitem__, cut(part)))
            for part in self.split_special.split(text)
        )

    def decode(self, ids: bytes) -> str:
        """The text of token ids as :meth:`encode` gives them; broken characters become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = np.frombuffer(ids, dtype="<u4")
        parts = [
            state.decode(b"".join(map(self.token_bytes.__getitem__, tokens[i : i + 4096].tolist())))
            for i in range(0, len(tokens), 4096)
        ]
        return "".join(parts) + state.decode(b"", final=True)


@lru_cache(maxsize=2)
def _coder(source: str) -> BytePairCoder:
    return BytePairCoder(source)


def _read(tokenizer: str | None) -> str:
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``token_ids`` to ``docs``: the ids of ``text``, little-endian 32-bit each.

    ``tokenizer`` is a byte-level tokenizer file on the machine that calls this (default:
    ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``); its content travels with the tasks. The texts
    of special tokens become those tokens. A NULL or empty text has no tokens.
    """
    source = _read(tokenizer)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        coder = _coder(source)
        return pa.array([coder.encode(t or "") for t in texts.to_pylist()], pa.binary())

    return docs.withColumn("token_ids", encode("text"))


def decode_documents(encoded: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add ``decoded`` to a table with ``token_ids``: the text they stand for."""
    source = _read(tokenizer)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        coder = _coder(source)
        return pa.array([coder.decode(i or b"") for i in ids.to_pylist()], pa.string())

    return encoded.withColumn("decoded", decode("token_ids"))


def token_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the encoded and decoded texts of ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return decode_documents(encode_documents(docs)).select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
