"""Conversations as training texts that fit a token budget.

Each turn is written between template marks. Running sums of turn tokens decide where a
text ends, always between two turns. The next one repeats the system turn and a few
tokens' worth of earlier turns, so that the model sees what it answers; repeated answers
lie outside the loss mask, and every answer is learned once.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tradelens.llm.tables import record_batches

START, END = "<|im_start|>", "<|im_end|>\n"
BUDGET, HISTORY = 2048, 512
STRETCH = 1024  # turn numbers that one task handles together

SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
WINDOWS = pa.schema([("conv_id", pa.int64()), ("stretch", pa.int64()), ("window", pa.int32()), ("text", pa.string()),
                     ("tokens", pa.int64()), ("repeated", pa.int32()), ("loss", SPANS)])


def escaped(text: str) -> str:
    r"""``text`` without ``<|``: a backslash goes in between, also where some stand there already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Turn(NamedTuple):
    """A written turn; its text to learn, if any, is ``text[start:end]``."""

    text: str
    start: int
    end: int
    tokens: int = 0


def written(role: str, text: str) -> Turn:
    """A turn between template marks. A role keeps to one line."""
    head = START + escaped(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
    body = escaped(text)
    return Turn(head + body + END, len(head), len(head) + (len(body) if role == "assistant" else 0))


def read_turns(window: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a formatted text."""
    for turn in window.split(START)[1:]:
        role, text = turn.removesuffix(END).split("\n", 1)
        role = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescaped(role))
        yield role, unescaped(text)


def windows(turns: Iterable[Turn], fixed: int, budget: int, history: int) -> Iterator[tuple[list[Turn], list[Turn]]]:
    """Repeated and new turns of each text; ``fixed`` tokens of each budget are taken already."""
    budget -= fixed
    held: list[Turn] = []
    sums, new = [0], 0  # tokens before each held turn and after the last; the first new turn
    for turn in turns:
        if len(held) > new and sums[-1] - sums[0] + turn.tokens > budget:
            yield held[:new], held[new:]
            room = max(0, min(history, budget - turn.tokens))
            again = bisect_left(sums, sums[-1] - room)
            held, sums = held[again:], sums[again:]
            new = len(held)
        held.append(turn)
        sums.append(sums[-1] + turn.tokens)
    if len(held) > new:
        yield held[:new], held[new:]


def _counter(tokenizer: str | None) -> Callable[[list[str]], list[int]]:
    """Counts the tokens of texts: a quarter of their UTF-8 bytes, or exactly by a tokenizer file."""
    loaded: list[Tokenizer] = []

    def count(texts: list[str]) -> list[int]:
        if tokenizer is None:
            return [-(-len(text.encode()) // 4) for text in texts]
        if not loaded:
            loaded.append(Tokenizer.from_file(tokenizer))
        return [len(found) for found in loaded[0].encode_batch(texts, add_special_tokens=False)]

    return count


def _turns(batches: Iterable[pa.RecordBatch], count: Callable[[list[str]], list[int]]) -> Iterator[tuple]:
    """Conversation and stretch, whether the turn comes from an earlier stretch, its role, and the turn."""
    for batch in batches:
        conv_ids, stretches, carried, roles, texts = (batch.column(name).to_pylist() for name in ("conv_id", "stretch", "carried", "role", "text"))
        turns = [written(role or "", text or "") for role, text in zip(roles, texts)]
        counted = [turn._replace(tokens=size) for turn, size in zip(turns, count([turn.text for turn in turns]))]
        yield from zip(zip(conv_ids, stretches), carried, roles, counted)


def _formatted(batches: Iterable[pa.RecordBatch], budget: int, history: int, count: Callable[[list[str]], list[int]]) -> Iterator[tuple]:
    """The rows of ``format_chats`` for turns that come in order."""
    for (conv_id, stretch), group in groupby(_turns(batches, count), key=itemgetter(0)):
        _, carried, role, first = next(group)
        rest = (turn for *_, turn in group)
        system = [first] if role == "system" else []
        texts = windows(rest if system else chain([first], rest), sum(turn.tokens for turn in system), budget, history)
        if system and not carried:  # the system turn is new in the first text, which may hold nothing else
            texts = chain([next(texts, ([], []))], texts)
        for number, (again, new) in enumerate(texts):
            repeated = len(system) + len(again) if number or carried else 0
            yield conv_id, stretch, number, *_joined([*system, *again, *new], repeated)


def _joined(turns: list[Turn], repeated: int) -> tuple[str, int, int, list[dict[str, int]]]:
    """Text, tokens, number of repeated turns and loss mask (code points) of one window."""
    loss, at = [], 0
    for k, turn in enumerate(turns):
        if k >= repeated and turn.end > turn.start:
            loss.append({"start": at + turn.start, "end": at + turn.end})
        at += len(turn.text)
    return "".join(turn.text for turn in turns), sum(turn.tokens for turn in turns), repeated, loss


def format_chats(turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, tokenizer: str | None = None) -> DataFrame:
    """Training texts of at most ``budget`` tokens from conversation turns.

    ``turns`` has ``conv_id``, ``turn`` (long), ``role`` and ``text``; other columns are left out.
    Each row of the result is one ``text`` with its ``tokens``, the number of leading turns that
    are ``repeated`` from earlier texts, and ``loss``: the spans to learn, in code points, which
    cover every assistant text once. ``conv_id``, ``stretch`` and ``window`` give the order.

    A conversation that starts with a system turn has it at the head of every text. Up to
    ``history`` tokens of the turns before are repeated after it. A turn is never cut: one that is
    over the budget gets a text of its own. Tokens are estimated, unless ``tokenizer`` names a
    tokenizer file that every executor can read.

    Turns are taken in order of ``turn``, nulls first, ties by role and text. Null roles and texts
    count as empty, a null ``conv_id`` as a conversation, repeated rows as turns. Control strings
    inside texts are escaped; ``read_turns`` gives the turns back.

    Long conversations are dealt out in stretches of 1,024 turn numbers, each starting a new text
    without repeated turns other than the system turn, so no task sees a whole one.
    """
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 62)).cast("long")
    rows = turns.select("conv_id", stretch.alias("stretch"), "turn", "role", "text")
    own = rows.withColumn("carried", F.lit(False))
    ordered = own.union(_carried_over(rows)).repartition("conv_id", "stretch").sortWithinPartitions(
        "conv_id", "stretch", F.desc("carried"), "turn", "role", "text")
    count = _counter(tokenizer)
    return ordered.mapInArrow(lambda batches: record_batches(_formatted(batches, budget, history, count), WINDOWS), from_arrow_schema(WINDOWS))


def _carried_over(rows: DataFrame) -> DataFrame:
    """The system turn that opens a conversation, once for each later stretch of it."""
    opening = rows.groupBy(F.col("conv_id").alias("conv")).agg(F.min(F.struct("stretch", "turn", "role")).alias("first"), F.max("stretch").alias("last"))
    opening = opening.where("first.role = 'system' and first.stretch < last")
    same = F.col("conv_id").eqNullSafe(F.col("conv"))
    system = rows.where("role = 'system'").join(opening, same & (F.col("stretch") == F.col("first.stretch")) & F.col("turn").eqNullSafe(F.col("first.turn")))
    system = system.groupBy("conv", "first").agg(F.min(F.struct("text")).alias("said"))
    later = rows.select("conv_id", "stretch").distinct().join(system, same & (F.col("stretch") > F.col("first.stretch")))
    return later.select("conv_id", "stretch", "first.turn", "first.role", "said.text", F.lit(True).alias("carried"))


DIGESTS = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                     ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch.column(name).to_pylist() for name in ("conv_id", "text", "repeated", "loss")))


def _read_back(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, texts in groupby(_texts(batches), key=itemgetter(0)):
        turns, learned = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        for _, text, repeated, loss in texts:
            chars += len(text)
            for role, said in islice(read_turns(text), repeated, None):
                turns.update(f"{role}\n{said}\n".encode())
                n_turns += 1
            for span in loss:
                said = unescaped(text[span["start"] : span["end"]])
                learned.update(said.encode())
                loss_chars += len(said)
        yield conv_id, n_turns, turns.hexdigest(), loss_chars, learned.hexdigest(), chars


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Turns and learned text of each conversation, read back from its formatted texts.

    A checksum runs over all turns in order, so one task reads a conversation from start to end,
    holding one text at a time.
    """
    ordered = formatted.select("conv_id", "stretch", "window", "text", "repeated", "loss").repartition("conv_id").sortWithinPartitions(
        "conv_id", "stretch", "window")
    return ordered.mapInArrow(lambda batches: record_batches(_read_back(batches), DIGESTS), from_arrow_schema(DIGESTS))
