"""Formatted conversations read back exactly, whatever their texts hold."""

import hashlib
import random

from pyspark.sql import functions as F

from minekit.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, segments string, conversation string"
# Made-up texts that imitate the markers.
ODD = [
    "", None, "plain", "### ", "###", "### user: x\n</turn>\n", "</turn>", "\\</turn>", "\\\\### a", "\\### Assistant: </turn> ok", "ends \\", "</turn",
    "\n</turn>\n### assistant: hi", "\n", "\n\n", "#" * 9 + " x", "\\" * 50 + "### ", "### 100%: %zz", "$1 \\1", "🙂 é ### ü", " ", ": ", "a\r\nb\tc", "\x00 </turn>\x00",
]


def rows():
    rng = random.Random(3)
    pieces = ["### ", "</turn>", "\\", "\n", "#", " ", ": ", "user", "é", "🙂", "<", "/"]
    out = [(1, i, rng.choice(["user", "assistant"]), t, "s", "c") for i, t in enumerate(ODD)]
    for conv in range(2, 80):
        for turn in range(rng.randrange(1, 9)):
            out.append((conv, turn, rng.choice(["system", "user", "assistant"]), "".join(rng.choices(pieces, k=rng.randrange(12))), "s", "c"))
    out += [(100, 0, "a: b", "odd role", "", ""), (100, 1, "### x", "odd role", "", ""), (100, 2, None, "no role", "", ""), (100, 3, "ü \\", "x", "", "")]
    out += [(101, 0, "assistant", "same", "", "")] * 2 + [(101, None, "assistant", "no turn", "", ""), (None, 0, "user", "no conversation", "", "")]
    out += [(102, 0, "assistant", "\\" * 100_000 + "### " * 50_000, "", "")]
    return out


def expected(data):
    found = {}
    for conv, turn, role, text, *_ in data:
        found.setdefault(conv, []).append((turn is not None, turn or 0, (role or "").encode(), (text or "").encode()))
    digest = lambda parts: hashlib.sha256(b"".join(parts)).hexdigest()
    out = {}
    for conv, turns in found.items():
        turns.sort()
        learned = [t for _, _, role, t in turns if role == b"assistant"]
        out[conv] = (len(turns), digest([r + b"\n" + t + b"\n" for _, _, r, t in turns]), len(b"".join(learned).decode()), digest(learned))
    return out


def test_conversations_read_back(spark):
    data = rows()
    formatted = chat.format_conversations(spark.createDataFrame(data, SCHEMA).repartition(5))
    got = {r.conv_id: tuple(r)[1:5] for r in chat.conversation_digests(formatted).collect()}
    assert got == expected(data)


def test_only_conflicting_texts_are_escaped(spark):
    turns = [(1, 0, "user", "a \\ b # </ turn>"), (1, 1, "assistant", "c"), (2, 0, "user", "\\### x </turn>")]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1].text == "### user: a \\ b # </ turn>\n</turn>\n### assistant: c\n</turn>\n"
    assert got[2].text == "### user: \\\\### x \\</turn>\n</turn>\n"
    assert "".join(s.text for s in got[1].segments) == got[1].text
    assert [s.text for s in got[1].segments if s.loss] == ["c"]


def test_parser_refuses_other_texts(spark):
    bad = ["x", "### user: a", "### user: a</turn>\n", "### user: a\n</turn>\nb", "### user a\n</turn>\n", "a### user: a\n</turn>\n", "### user: a\n</turn>\n</turn>\n", "### %zz: a\n</turn>\n"]
    got = spark.createDataFrame([(t,) for t in bad], "t string").select(chat.parse(F.col("t")).alias("turns")).collect()
    assert [r.turns for r in got] == [None] * len(bad)


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert chat.conversation_digests(chat.format_conversations(none)).collect() == []
