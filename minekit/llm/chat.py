"""Conversations as one training text each, which reads back exactly.

A turn is written as `### role: text`, a line break, `</turn>` and a line break. A
deterministic parser reads such texts: it splits them at the markers, and a
backslash in front of a marker makes it content. Each turn is parsed right after it is
written. If the parser does not return the turn as it was, because its text
holds markers of its own or backslashes before them, every such marker gets one more
backslash. In the end the whole text is parsed and compared with all turns.

Everything runs as Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
_ANY = f"(?:{OPEN}|{CLOSE})"
_FREE = r"(?<!\\)"  # the start of a run of backslashes, or of a marker without any


def _unescaped(marker: str) -> str:
    """Pattern for a marker without a backslash; it begins with the plain marker, which makes the search fast."""
    return rf"{marker}(?<!\\{marker})"


#: Roles whose texts a model learns to write.
LEARNED = ("assistant",)


def escape(text: Column) -> Column:
    """One more backslash before every marker in `text`."""
    return F.regexp_replace(text, rf"{_FREE}(\\*+{_ANY})", r"\\$1")


def unescape(text: Column) -> Column:
    """One backslash less before every marker that has any."""
    return F.when(F.contains(text, F.lit("\\")), F.regexp_replace(text, rf"{_FREE}\\(\\*+{_ANY})", "$1")).otherwise(text)


def _rest(text: Column, start: Column | int) -> Column:
    return F.substring(text, start, F.length(text))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _turn(part: Column) -> Column:
    """The (role, text) of what follows an opening marker; null if it does not follow the grammar."""
    colon = F.instr(part, ": ")
    role = F.try_url_decode(F.substring(part, F.lit(1), colon - 1))
    body = F.split(_rest(part, colon + 2), _unescaped(CLOSE))

    def turn(body: Column) -> Column:
        inside = F.get(body, F.lit(0))
        whole = (F.size(body) == 2) & (F.get(body, F.lit(1)) == "\n") & inside.endswith("\n")
        return F.when(whole, unescape(F.substring(inside, F.lit(1), F.length(inside) - 1)))

    both = _with(F.struct(role.alias("role"), _with(body, turn).alias("text")), lambda t: F.when(t["role"].isNotNull() & t["text"].isNotNull(), t))
    return F.when(colon > 0, both)


def parse(formatted: Column) -> Column:
    """The turns of a formatted text as an array of (role, text); null if it does not follow the grammar."""

    def turns(parts: Column) -> Column:
        return F.when(F.get(parts, F.lit(0)) == "", F.transform(F.slice(parts, F.lit(2), F.size(parts)), _turn))

    return _with(_with(F.split(formatted, _unescaped(OPEN)), turns), lambda found: F.when(~F.exists(found, lambda t: t.isNull()), found))


def _written(role: Column, text: Column) -> tuple[Column, Column, Column]:
    return F.concat(F.lit(OPEN), F.url_encode(role), F.lit(": ")), text, F.lit(f"\n{CLOSE}\n")


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text", learned: tuple[str, ...] = LEARNED
) -> DataFrame:
    """One formatted text per conversation.

    Returns (conversation, text string, segments array of (text string, loss boolean)).
    The segments, joined, are the text; `loss` marks what a model learns to write: the texts
    of the `learned` roles. Rows are ordered by turn (null first), then role and text. A null role
    or text counts as an empty one, and repeated rows are turns of their own. Rows without
    a conversation form one together. Other columns are left out, whatever their names. A
    conversation becomes one value, so it must fit in a task.
    """
    who, said = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in (role, text))
    rows = turns.select(turns[conversation].alias("conversation"), turns[turn].alias("turn"), who.alias("role"), said.alias("text"))
    same = parse(F.concat(*_written(F.col("role"), F.col("text")))).eqNullSafe(F.array(F.struct("role", "text")))
    head, content, end = _written(F.col("role"), F.when(same, F.col("text")).otherwise(escape(F.col("text"))))
    loss = F.col("role").isin(*learned)
    pieces = [F.struct(part.alias("text"), mark.alias("loss")) for part, mark in ((head, F.lit(False)), (content, loss), (end, F.lit(False)))]
    written = rows.withColumn("segments", F.array(*pieces))

    one = written.groupBy("conversation").agg(F.array_sort(F.collect_list(F.struct("turn", "role", "text", "segments"))).alias("turns"))
    joined = one.select("conversation", "turns", F.flatten("turns.segments").alias("segments"))
    full = joined.withColumn("text", F.array_join("segments.text", ""))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = F.when(parse(F.col("text")).eqNullSafe(source), F.col("text")).otherwise(F.raise_error(F.lit("a formatted conversation does not read back")))
    return full.select(F.col("conversation").alias(conversation), checked.alias("text"), "segments")


def learned_text(segments: Column) -> Column:
    """What the loss mask covers, as it stood in the source, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def conversation_digests(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Sizes and SHA-256 digests of what formatted conversations read back as.

    Two corpora with equal digests hold the same turns and the same learned texts.
    """
    read = formatted.select(conversation, parse(F.col("text")).alias("turns"), learned_text(F.col("segments")).alias("learned"), F.length("text").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
