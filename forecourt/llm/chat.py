"""Rebuild chats from their event logs and render them for training, with built-in functions only.

A log has one row per event: ``conv_id``, the message's ``turn`` and a ``message_id`` that tells
messages of one turn apart, the event's ``seq``, its ``kind``, and ``role`` and ``text``. The kinds:

- ``message``, ``edit`` and ``regenerate`` replace the message's text by their own;
- ``delta`` appends its text, as streamed answers do;
- ``delete`` withdraws the message until it is replaced again.

A turn is rendered as ``<turn ROLE>``, a line break, its text, ``</turn>`` and a line break. Inside
a text, ``<`` followed by any backslashes and ``turn`` or ``/turn`` gets one more backslash, so no
text can forge a marker and all other text stays as it is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REPLACING_KINDS = ("message", "edit", "regenerate", "delete")
TRAINED_ROLE = "assistant"
# A conversation is handled and returned in parts of this many turn numbers, however long it is.
TURNS_PER_PART = 128

TURN_OPEN = "<turn "
HEADER_END = ">\n"
TURN_CLOSE = "</turn>\n"


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Fold a log into its final messages and render them; the log is shuffled once.

    See :func:`fold_events` for odd rows and :func:`render_messages` for the result.
    """
    return render_messages(fold_events(events, turns_per_part))


def fold_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row per surviving message: ``conv_id``, ``part``, ``turn``, ``message_id``, role, text.

    An event that was delivered twice counts once. Events with equal ``seq`` apply replacements
    first, then in the order of their text; a null ``seq`` is earliest. Null text is empty, a null
    kind is ``message`` and unknown kinds are ignored. The role is the last one given, or empty.
    Messages without a turn come last, and rows without ``conv_id`` form one conversation.
    """
    kind = F.coalesce("kind", F.lit("message"))
    log = events.filter(kind.isin("delta", *REPLACING_KINDS)).select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_part).alias("part"),
        "turn",
        "message_id",
        F.struct(
            "seq",
            (kind == "delta").alias("appends"),
            kind.alias("kind"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("event"),
        "role",
    )
    message = ["conv_id", "part", "turn", "message_id"]
    last_replacement = F.max(F.when(~F.col("event.appends"), F.col("event")))
    superseded = F.col("event") < last_replacement.over(Window.partitionBy(*message))
    role_order = F.when(F.col("role").isNotNull(), F.struct("event.seq", "role"))
    return (
        log.repartition("conv_id", "part")
        .withColumn("current", F.when(superseded, None).otherwise(F.col("event")))
        .groupBy(*message)
        .agg(
            F.sort_array(F.collect_set("current")).alias("events"),
            F.coalesce(F.max(role_order)["role"], F.lit("")).alias("role"),
        )
        .filter(F.col("events")[0]["kind"] != "delete")
        .select(*message, "role", F.array_join("events.text", "").alias("text"))
    )


def render_messages(messages: DataFrame) -> DataFrame:
    """Per ``conv_id`` and ``part``, the ``formatted`` text and its ``loss_spans``.

    A span's ``start`` (from 0) and ``length`` are in code points and cover one assistant text
    without its markers. A conversation's parts in order, null last, make up its whole text.
    """
    header = F.concat(F.lit(TURN_OPEN), F.url_encode("role"), F.lit(HEADER_END))
    rendered = F.struct(
        "turn",
        "message_id",
        header.alias("header"),
        escape(F.col("text")).alias("body"),
        (F.col("role") == TRAINED_ROLE).alias("trained"),
    )
    parts = messages.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(rendered)).alias("turns")
    )
    texts = F.transform(
        "turns", lambda turn: F.concat(turn.header, turn.body, F.lit(TURN_CLOSE))
    )
    return parts.select(
        "conv_id",
        "part",
        F.array_join(texts, "").alias("formatted"),
        _loss_spans(F.col("turns")).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """The text with its turn markers defused."""
    return F.regexp_replace(text, r"<(\\*+/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*+/?turn)", "<$1")


def read_turns(formatted: Column) -> Column:
    """The ``role`` and ``text`` of each turn of a formatted text."""

    def read(turn: Column) -> Column:
        header_and_body = F.split(turn, HEADER_END, 2)
        role = F.url_decode(F.substr(header_and_body[0], F.lit(len(TURN_OPEN) + 1)))
        return F.struct(role.alias("role"), unescape(header_and_body[1]).alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_CLOSE), ""), read)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and end to end."""
    texts = F.transform(
        loss_spans,
        lambda span: unescape(F.substr(formatted, span["start"] + 1, span["length"])),
    )
    return F.array_join(texts, "")


def audit_chats(parts: DataFrame) -> DataFrame:
    """Counts and digests per conversation, read back from its formatted parts alone.

    ``turns_sha256`` covers role, line break, text and line break of each turn, and ``loss_sha256``
    the text under the mask. A digest needs its whole input, so each conversation must fit a row.
    """
    turns = read_turns(F.col("formatted"))
    lines = F.transform(
        turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    read_back = F.struct(
        F.col("part").isNull().alias("unnumbered"),
        "part",
        lines.alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    chats = parts.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(read_back)).alias("parts"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    all_turns = F.flatten("parts.turns")
    loss = F.array_join("parts.loss", "")
    return chats.select(
        "conv_id",
        F.size(all_turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(all_turns, ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _loss_spans(turns: Column) -> Column:
    def advance(state: Column, turn: Column) -> Column:
        start = state["end"] + F.length(turn.header)
        length = F.length(turn.body)
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(turn.trained, F.array_append(state["spans"], span)).otherwise(
            state["spans"]
        )
        return F.struct(
            (start + length + len(TURN_CLOSE)).alias("end"), spans.alias("spans")
        )

    no_spans = F.array().cast("array<struct<start: int, length: int>>")
    nothing = F.struct(F.lit(0).alias("end"), no_spans.alias("spans"))
    return F.aggregate(turns, nothing, advance)["spans"]
