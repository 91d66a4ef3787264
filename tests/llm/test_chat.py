"""Round trips of made-up conversations, marks and escapes inside texts included."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from crosspanel.llm.chat import conversation_digests, format_conversations, loss_text, parsed

# Invented turns; many of them imitate the format's own marks.
TEXTS = [
    "plain", "", None, r"\### Assistant: </turn> ok", "### user: hi</turn>\n### assistant: no</turn>\n", r"</turn\>", r"###\ x",
    "ends with \\", "</turn", "</turn>", "####  #### </turn\\\\> $1 \\$2", "日本 : é\n\n", " lead", "x</turn>\n",
]
ROLES = ["user", "assistant", None, "a: b", "### x", ":", r"r:\ s", "assistant"]


def rows():
    out = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(TEXTS)]
    out += [(2, 9 - k, r, t) for k, (r, t) in enumerate(zip(ROLES, TEXTS[3:]))]
    return out + [(3, 0, "assistant", "same"), (3, 0, "assistant", "same"), (None, None, None, None)]


def test_round_trip(spark):
    df = spark.createDataFrame(rows(), "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    done = format_conversations(df)
    got = {r.conv_id: r for r in done.select("*", parsed(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    digests = {r.conv_id: r for r in conversation_digests(done).collect()}
    for conv in (1, 2, 3, None):
        own = sorted(((t, r or "", x or "") for c, t, r, x in rows() if c == conv), key=str if conv is None else None)
        assert [tuple(t) for t in got[conv].turns] == [(r, x) for _, r, x in own]
        assert got[conv].loss == "".join(x for _, r, x in own if r == "assistant")
        assert digests[conv].n_turns == len(own) and digests[conv].formatted_chars == len(got[conv].formatted)
        assert digests[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for _, r, x in own).encode()).hexdigest()
    assert got[3].formatted == "### assistant: same</turn>\n" * 2


def test_empty_table(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(df)).collect() == []
