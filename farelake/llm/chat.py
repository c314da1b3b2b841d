"""Format conversations for training, with a mask of the tokens to learn from.

A conversation is rendered as a whole: a marker, the role, a separator, the text and an end
marker for every turn. Control strings inside texts are escaped, so that text cannot pose as a
marker, and reading the format back gives the texts unchanged. The rendering is encoded once,
with the characters each token covers, and the sorted spans of the assistant's texts are looked
up among the tokens by binary search.

Turns are ordered by number, then role and text; null numbers come first, and null roles and
texts are empty. Rows with a null conversation form one conversation. Conversations of more than
``PART_TURNS`` turns are formatted in parts, whose texts follow one another.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.tokens import tokenizer_folder

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END) + "\n", re.DOTALL)
LEARNED_ROLE = "assistant"
PART_TURNS = 500


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text of (role, text) turns and the spans of the texts to learn from."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        if role == LEARNED_ROLE:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END, "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in the spans; both are sorted, and markers end tokens at span ends."""
    mask = np.zeros(len(offsets) + 1, np.int8)
    if len(offsets) and spans:
        first, last = np.array([s for s in spans if s[0] < s[1]] or [(0, 0)]).T
        np.add.at(mask, np.searchsorted(offsets[:, 0], first, "left"), 1)
        np.add.at(mask, np.searchsorted(offsets[:, 0], last, "left"), -1)
    return np.cumsum(mask)[:-1].astype(bool)


def format_conversations(spark: SparkSession, turns: DataFrame, definition: str) -> DataFrame:
    """One row per conversation part: text, token ids, each token's last character, loss mask."""
    shared = spark.sparkContext.broadcast(definition)  # the size of one vocabulary
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    part = F.floor((F.row_number().over(order) - 1) / PART_TURNS).alias("part")
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    parts = (
        turns.select("conv_id", "turn", "role", "text", part)
        .groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )

    @F.pandas_udf("formatted string, token_ids array<int>, token_ends array<int>, loss_mask array<boolean>")
    def formatted(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        from tokenizers import AddedToken, Tokenizer

        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.add_special_tokens([AddedToken(x, special=True, normalized=False) for x in (START, SEPARATOR, END)])
        for roles, texts in batches:
            rows = []
            for each in zip(roles, texts):
                text, spans = render(list(zip(*each)))
                encoded = tokenizer.encode(text, add_special_tokens=False)
                offsets = np.array(encoded.offsets).reshape(-1, 2)
                rows.append((text, encoded.ids, offsets[:, 1], loss_mask(offsets, spans)))
            yield pd.DataFrame(rows, columns=["formatted", "token_ids", "token_ends", "loss_mask"])

    result = formatted(F.col("turns.role"), F.col("turns.text"))
    return parts.select("conv_id", "part", result.alias("result")).select("conv_id", "part", "result.*")


def read_back(parts: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and learned text, taken from the formatted parts."""
    schema = (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, done = None, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                conv_id = None if pd.isna(row.conv_id) else int(row.conv_id)
                if now is None or conv_id != now[0]:
                    done += [now] if now else []
                    now = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in TURN.findall(row.formatted):
                    now[1] += 1
                    now[2].update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                ends = np.concatenate([[0], row.token_ends]).astype(int)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], row.loss_mask, [0]]).astype(int)))
                for first, last in edges.reshape(-1, 2):
                    learned = unescape(row.formatted[ends[first] : ends[last]])
                    now[3] += len(learned)
                    now[4].update(learned.encode())
                now[5] += len(row.formatted)
            if len(done) > 1000:
                yield frame(done)
                done = []
        yield frame(done + ([now] if now else []))

    def frame(rows: list[list]) -> pd.DataFrame:
        values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
        out = pd.DataFrame(values, columns=[column.split()[0] for column in schema.split(", ")])
        return out.astype({"conv_id": "Int64"})

    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInPandas(digests, schema)


def conversation_digests(spark: SparkSession, turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations, then report what the formatted texts and masks contain."""
    with open(f"{tokenizer_folder(tokenizer_dir)}/byte_bpe_50k.json", encoding="utf-8") as file:
        return read_back(format_conversations(spark, turns, file.read()))
