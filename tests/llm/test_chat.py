"""Tests for event log aggregation and chat formatting round trips. All chat turns are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from forecourt.llm.chat import audit_chats, fold_events, format_chats, read_turns
from tests.llm.corpus import tally, with_conflicting_columns

LOG_SCHEMA = "conv_id long, turn long, message_id int, seq int, kind string, role string, text string"


def make_log_df(spark, events):
    return with_conflicting_columns(spark.createDataFrame(events, LOG_SCHEMA))


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_aggregates_events_into_final_messages(spark):
    histories = {
        "streamed": [(0, "message", ""), (1, "delta", "str"), (2, "delta", "eamed")],
        "edited!": [(0, "message", "draft"), (1, "edit", "edited"), (2, "delta", "!")],
        "again": [
            (1, "delta", "first try"),
            (2, "regenerate", None),
            (3, "delta", "again"),
        ],
        "haha": [(1, "delta", "ha"), (1, "delta", "ha"), (2, "delta", "ha")],
        "restored": [(0, "message", "x"), (1, "delete", None), (2, "edit", "restored")],
        "zab": [(1, "delta", "b"), (1, "delta", "a"), (1, "message", "z")],
        "early late": [
            (None, None, "early"),
            (4, "delta", " late"),
            (5, "typing", "..."),
        ],
        None: [
            (0, "message", "secret"),
            (1, "delete", None),
            (2, "delta", "straggler"),
        ],
    }
    events = [
        (1, turn, 0, seq, kind, None if n else "assistant", text)
        for turn, history in enumerate(histories.values())
        for n, (seq, kind, text) in enumerate(history)
    ]
    random.Random(15).shuffle(events)
    expected = {
        (turn, "assistant", text): 1 for turn, text in enumerate(histories) if text
    }
    assert (
        tally(fold_events(make_log_df(spark, events)), "turn", "role", "text")
        == expected
    )


def test_applies_chat_template_and_loss_mask(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "1 < 2?"),
        (1, 1, 0, 1, "message", "assistant", "🙂</turn>"),
    ]
    chat = format_chats(make_log_df(spark, events)).first()
    assert (
        chat.formatted
        == "<turn user>\n1 < 2?</turn>\n<turn assistant>\n🙂<\\/turn></turn>\n"
    )
    assert [chat.formatted[start:][:length] for start, length in chat.loss_spans] == [
        "🙂<\\/turn>"
    ]


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(16)
    fragments = [*"<\\/>\n%🙂 ", "turn", "</turn>\n", "<turn assistant>\n", "$1"]
    roles = ["user", "assistant", "assistant", "tool>\n</turn>\n+ é%", None]
    chats = {
        conv_id: [
            (
                rng.choice(roles),
                "".join(rng.choices(fragments, k=rng.randrange(9))) or None,
            )
            for _ in range(n_turns)
        ]
        for conv_id, n_turns in [
            *((n, 1 + n % 6) for n in range(60)),
            (60, 1_500),
            (None, 3),
        ]
    }
    chats[61] = [("assistant", "long <" + "\\" * 200_000 + "turn")]
    events = [
        (
            conv_id,
            turn - 2 if turn + 1 < len(turns) else None,
            0,
            0,
            "message",
            role,
            text,
        )
        for conv_id, turns in chats.items()
        for turn, (role, text) in enumerate(turns)
    ]
    formatted_df = format_chats(make_log_df(spark, events + events[:20]))
    assert (
        formatted_df.select(F.max(F.size(read_turns(F.col("formatted"))))).first()[0]
        == 128
    )
    expected = {}
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        loss_text = "".join(text or "" for role, text in turns if role == "assistant")
        expected[
            conv_id,
            len(turns),
            sha256_hex(transcript),
            len(loss_text),
            sha256_hex(loss_text),
        ] = 1
    assert tally(audit_chats(formatted_df).drop("formatted_chars")) == expected


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    formatted_df = format_chats(
        make_log_df(spark, [(1, 0, 0, 0, "message", "user", "hi")])
    )
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_handles_empty_input(spark):
    assert audit_chats(format_chats(make_log_df(spark, []))).count() == 0
