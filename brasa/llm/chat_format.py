"""Formatting conversations as training text, with the spans a model learns to write."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brasa.llm.chat_template import compile_template, unescape_line, unescape_text

# Turns between control strings; control strings inside roles and texts are escaped.
CHAT_TEMPLATE = (
    "{% for message in messages %}<|im_start|>{{ message.role | escape_line }}\n"
    "{% if message.role == 'assistant' %}"
    "{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|im_end|>\n{% endfor %}")
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)

FORMATTED = "formatted string, loss_spans array<struct<start:int,end:int>>"
READ_BACK = "n_turns long, turns string, loss_text string"


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE,
                         id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: its id, the ``formatted`` text and the ``loss_spans`` of it
    that the template marks as generated, in code points.

    Rows are put in order of turn, then role and text, so ties and repeated rows give the
    same text every time; a null turn comes first. Null roles and texts count as empty,
    rows with a null id form one conversation, and extra columns are left out. The
    longest conversation must fit in memory, as its formatted text is one value.
    """
    @F.pandas_udf(FORMATTED)
    def formatted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        render = compile_template(template)
        for conversations in batches:
            made = [render(messages=[dict(m) if isinstance(m, dict) else m.asDict() for m in c])
                    for c in conversations]
            yield pd.DataFrame({
                "formatted": [text for text, _ in made],
                "loss_spans": [[{"start": a, "end": b} for a, b in spans] for _, spans in made]})

    whole = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    grouped = turns.groupBy(id_col).agg(F.sort_array(F.collect_list(
        F.struct("turn", whole("role"), whole("text")))).alias("messages"))
    return grouped.select(id_col, formatted("messages").alias("f")).select(id_col, "f.*")


def read_conversations(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What ``format_conversations`` with its own template wrote, read back from the text:
    the number of turns, role and text of each turn on lines of their own, and all text
    under the loss spans, unescaped."""
    @F.pandas_udf(READ_BACK)
    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marked in zip(texts, spans):
            turns = _TURN.findall(text)
            rows.append((
                len(turns),
                "".join(f"{unescape_line(role)}\n{unescape_text(said)}\n" for role, said in turns),
                "".join(unescape_text(text[s["start"]:s["end"]]) for s in marked)))
        return pd.DataFrame(rows, columns=["n_turns", "turns", "loss_text"])

    back = read(F.col("formatted"), F.col("loss_spans"))
    return formatted.withColumn("back", back).select("*", "back.*").drop("back")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Conversations formatted, read back and reduced to counts and digests."""
    back = read_conversations(format_conversations(turns))
    return back.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
