"""Pack tokenised documents into training sequences by vector best-fit.

Only documents longer than a sequence are cut. A sequence has three capacities: tokens,
documents and attention cost (the sum of squared lengths). A piece goes where it fits every one
of them and leaves the smallest weighted norm of what remains. Pieces are dealt into groups of
bounded size at random, and each group is packed by one task, longest pieces first, which costs
at most about one sequence a group. Documents without tokens have no piece. Repeated rows are packed
as often as they occur.

Each piece keeps its token ids, packed as little-endian unsigned 32-bit numbers: the pieces of a
sequence, joined in the order of their offsets, are the sequence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.tokens import encode, tokenizer_folder
from farelake.session import checkpoint_root

GROUP_PIECES = 10_000
END_OF_DOCUMENT = 1


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds, and how much the remainder of each capacity counts."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096 * 4096
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> np.ndarray:
    """The bin of each piece; pieces are placed in the given order."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    left = np.empty((3, len(lengths)))  # of each bin, as shares of the limits
    bins, used = np.empty(len(lengths), np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        after = left[:, :used] - (np.array([n, 1.0, float(n) * n]) / limits)[:, None]
        fits = (after > -1e-9).all(axis=0)
        if fits.any():
            at = int(np.where(fits, (weights * after * after).sum(axis=0), np.inf).argmin())
            left[:, at] = after[:, at]
        else:
            at = used
            left[:, at] = 1.0 - np.array([n, 1.0, float(n) * n]) / limits
            used += 1
        bins[i] = at
    return bins


def cut(encoded: DataFrame, ids: str, tokens: int, keep_ids: bool = True) -> DataFrame:
    """One row per piece: its number, first token, length, the CRC-32 of its packed ids, and these ids."""
    total = F.octet_length(ids) / 4
    starts = F.when(total > 0, F.sequence(F.lit(0), F.floor((total - 1) / tokens))).otherwise(F.array().cast("array<bigint>"))

    def piece(i):
        own = F.substring(ids, (i * tokens * 4 + 1).cast("int"), F.lit(tokens * 4))
        return F.struct(
            i.cast("int").alias("piece"),
            (i * tokens).alias("start"),
            (F.octet_length(own) / 4).cast("long").alias("length"),
            F.crc32(own).alias("ids_crc32"),
            *([own.alias("ids")] if keep_ids else []),
        )

    others = [c for c in encoded.columns if c not in (ids, "_pieces")]
    pieces = encoded.select(*others, F.transform(starts, piece).alias("_pieces"))
    # For a plain inline() Spark would first test for empty arrays, and encode every text twice.
    return pieces.select(*others, F.inline_outer("_pieces")).where(F.col("piece").isNotNull())


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a sequence and its place there. ``pieces`` is read twice, so store it before."""
    groups = pieces.count() // group_pieces + 1
    schema = f"{', '.join(f'`{name}` {kind}' for name, kind in pieces.dtypes)}, sequence_id long, offset long"

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "ids_crc32"], ascending=False, kind="stable")
        group["sequence_id"] = best_fit(group["length"].to_numpy(), capacity) * groups + group["_group"]
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="_group")

    return (
        pieces.withColumn("_group", F.pmod(F.xxhash64(*pieces.columns), F.lit(groups)))
        .groupBy("_group").applyInPandas(packed, schema)
    )


def pack_documents(
    spark: SparkSession, documents: DataFrame, tokenizer_dir: str | None = None, capacity: Capacity = Capacity(),
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenise documents, end each with a separator, and pack them.

    Without ``keep_ids`` the result is only the plan of the packing, with a checksum of each piece.
    """
    with open(f"{tokenizer_folder(tokenizer_dir)}/word_bpe_49k.json", encoding="utf-8") as file:
        tokens = encode(spark, file.read())(F.col("text"))
    end = F.lit(bytearray(END_OF_DOCUMENT.to_bytes(4, "little")))
    encoded = documents.select("doc_id", tokens.alias("ids")).select("doc_id", F.concat("ids", end).alias("ids"))
    checkpoint_root(spark)
    pieces = cut(encoded, "ids", capacity.tokens, keep_ids)
    if not keep_ids:
        return pack(pieces.checkpoint(), capacity)
    pieces = pieces.withColumn("row", F.monotonically_increasing_id()).checkpoint()  # which fixes the numbers
    places = pack(pieces.select("row", "length", "ids_crc32"), capacity)  # without the ids, groups stay small
    return pieces.join(places.select("row", "sequence_id", "offset"), "row").drop("row")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of every document goes in sequences of 4,096 tokens."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(spark, documents, tokenizer_dir, keep_ids=False)
