"""Format conversations as training text with a loss mask, and read them back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeshore.llm.chat_template import compile_template
from lakeshore.llm.common import bound_batches

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that steer common chat models; none survives unescaped inside a text.
CONTROL_STRINGS = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
CHAT_TEMPLATE = (
    "{% for message in messages %}" + START + "{{ message.role | escape }}" + MIDDLE
    + "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    + "{% else %}{{ message.text | escape }}{% endif %}" + END + "{% endfor %}"
)
FORMATTED_SCHEMA = "conv_id long, formatted string, loss_spans array<struct<start:long,end:long>>"
DIGEST_SCHEMA = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                 "formatted_chars long")

_CONTROL = re.compile("(?=" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")(.)", re.DOTALL)
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(MIDDLE) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """Double every backslash and break each control string with one backslash."""
    return _CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """The inverse of ``escape``."""
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """(role, text) of each turn of a text made with CHAT_TEMPLATE."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_conversations(turns: DataFrame, template: str = CHAT_TEMPLATE) -> DataFrame:
    """One row per conv_id: the formatted text and the spans to learn (code points).

    Turns are ordered by ``turn``, null first, and equal ones by role and text;
    repeated rows stay. A null role or text is empty. An empty table gives an
    empty result; other columns are ignored. A conversation becomes one value,
    so its turns must fit in one task.
    """
    bound_batches(turns.sparkSession)
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("messages"))

    def render(batches: Iterator) -> Iterator:
        import pyarrow as pa

        run = compile_template(template, {"escape": escape})
        spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            done = [run(messages) for messages in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).cast(pa.int64()), pa.array(["".join(x.pieces) for x in done], pa.string()),
                 pa.array([[{"start": a, "end": b} for a, b in x.spans] for x in done], spans)],
                ["conv_id", "formatted", "loss_spans"])

    return whole.mapInArrow(render, FORMATTED_SCHEMA)


def formatted_digest(formatted: DataFrame) -> DataFrame:
    """What a reader gets back from formatted conversations, as sizes and SHA-256 digests.

    ``turns_sha256`` is taken of role, line break, text, line break for each
    turn; ``loss_sha256`` of all text to learn, unescaped and joined.
    """

    def digest(batches: Iterator) -> Iterator:
        import pyarrow as pa

        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                text = row["formatted"]
                turns = read_turns(text)
                learned = "".join(unescape(text[span["start"]:span["end"]]) for span in row["loss_spans"])
                rows.append((row["conv_id"], len(turns), sha("".join(f"{role}\n{said}\n" for role, said in turns)),
                             len(learned), sha(learned), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)], names)

    return formatted.mapInArrow(digest, DIGEST_SCHEMA)
