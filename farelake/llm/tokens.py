"""Encode texts into token ids and back with vocabularies of the tokenizers library.

Byte-level vocabularies spell every byte as one printable character. Token ids are packed as
little-endian unsigned 32-bit numbers, as training shards store them. A null text has no tokens.
"""

from __future__ import annotations

import base64
import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# How texts are split before byte pairs merge, for vocabularies given as ranked tokens.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Code points that \s matches there, and the letters of western European languages.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
# Tokens never reach across these pieces, so each distinct one needs encoding only once. A word
# is a piece of its own where a space, a digit or ASCII punctuation ends it.
PIECES = re.compile(
    f" ?[{LATIN}]++(?=[{SPACE}!-@[-`{{-~]|\\Z)| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
WORD = re.compile(f" ?[{LATIN}]+")
# So many pieces are remembered at most, and none of more than so many characters.
REMEMBERED = 500_000
REMEMBERED_CHARS = 40


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def definition_from_ranks(path: str) -> str:
    """The tokenizer, as JSON, of a file with a base64 token and its rank in each line.

    Any two neighbours that join into a token may merge, lowest rank first.
    """
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    characters = byte_characters()
    spell = lambda token: "".join(characters[b] for b in token)
    merges = []
    for token in sorted(ranks, key=ranks.get):
        cuts = [(token[:i], token[i:]) for i in range(1, len(token))]
        pairs = [pair for pair in cuts if pair[0] in ranks and pair[1] in ranks]
        merges += [(spell(a), spell(b)) for a, b in sorted(pairs, key=lambda pair: (ranks[pair[0]], ranks[pair[1]]))]
    vocabulary = {spell(token): rank for token, rank in ranks.items()}
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(False, use_regex=False)]
    )
    return tokenizer.to_str()


class Encoder:
    """Encodes texts piece by piece and remembers the pieces."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.words_only = '"Lowercase"' in definition  # such vocabularies also drop white space
        self.spelling = str.maketrans(dict(enumerate(byte_characters())))
        self.known: dict[str, bytes] = {}

    def _encode(self, piece: str) -> bytes:
        if WORD.fullmatch(piece):  # a single unit for the merges, so splitting it can be left out
            word = piece.lower().lstrip() if self.words_only else piece
            ids = [token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def ids(self, text: str) -> bytes:
        known, packed = self.known, []
        if len(known) > REMEMBERED:
            known.clear()
        for piece in PIECES.findall(text):
            ids = known.get(piece)
            if ids is None:
                ids = self._encode(piece)
                if len(piece) <= REMEMBERED_CHARS:
                    known[piece] = ids
            packed.append(ids)
        return b"".join(packed)


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(maxsize=2)
def token_bytes(definition: str) -> dict[int, bytes]:
    """The bytes of every token of a byte-level vocabulary."""
    values = {c: b for b, c in enumerate(byte_characters())}
    return {i: bytes(map(values.__getitem__, token)) for token, i in json.loads(definition)["model"]["vocab"].items()}


def encode(spark: SparkSession, definition: str) -> Callable[[Column], Column]:
    """A function from a text column to packed token ids."""
    shared = spark.sparkContext.broadcast(definition)  # the size of one vocabulary

    @F.pandas_udf(T.BinaryType())
    def packed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda text: encoder(shared.value).ids(text or ""))

    return packed


def token_spans(spark: SparkSession, definition: str) -> Callable[[Column], Column]:
    """A function from a text column to the first and last character (exclusive) of each token."""
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("array<array<int>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            known = encoder(shared.value).tokenizer
            yield batch.map(lambda text: known.encode(text or "", add_special_tokens=False).offsets)

    return spans


def decode_ids(definition: str, ids: bytes | None) -> bytes:
    """The bytes that packed ids stand for; part of a text may begin or end within a character."""
    known = token_bytes(definition)
    return b"".join([known[i] for i in np.frombuffer(ids or b"", "<u4").tolist()])


def decode(spark: SparkSession, definition: str) -> Callable[[Column], Column]:
    """A function from packed token ids to the bytes they stand for."""
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf(T.BinaryType())
    def decoded(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in ids:
            yield batch.map(lambda x: decode_ids(shared.value, x))

    return decoded


def encode_and_decode(spark: SparkSession, definition: str) -> Callable[[Column], Column]:
    """A function from a text column to its packed ids and their bytes, made by one Python worker."""
    shared = spark.sparkContext.broadcast(definition)

    @F.pandas_udf("ids binary, decoded binary")
    def both(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            ids = batch.map(lambda text: encoder(shared.value).ids(text or ""))
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(lambda x: decode_ids(shared.value, x))})

    return both


def tokenizer_folder(folder: str | None) -> str:
    """The folder with vocabulary files; by default the one that TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every document with the multilingual byte vocabulary and decode it again."""
    definition = definition_from_ranks(f"{tokenizer_folder(tokenizer_dir)}/byte_bpe_multi_50k.tiktoken")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    encoded = documents.select("doc_id", encode_and_decode(spark, definition)("text").alias("made"))
    return encoded.select(
        "doc_id",
        (F.octet_length("made.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("made.ids", 256).alias("ids_sha256"),
        F.sha2("made.decoded", 256).alias("decoded_sha256"),
    )
