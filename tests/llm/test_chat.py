"""Tests for chat snapshot deduplication and rendering. All chat turns are synthetic."""

import random

from rxmart.llm.chat import ChatTemplate, format_chats
from tests.llm.support import table, with_clashing_columns
from tests.support import assert_rows, collect_rows

SCHEMA = "conv_id long, turn long, role string, text string"
PLAIN_TEMPLATE = ChatTemplate(
    before_role="", before_text=":", after_text="", after_turn=";"
)


def test_drops_duplicate_and_prefix_conversations(spark, either_path):
    rng = random.Random(0)
    chats = [
        tuple((("user", "assistant")[n % 2], rng.choice("ab")) for n in range(length))
        for length in rng.choices(range(1, 8), k=120)
    ]
    long_chat = tuple(("user", str(n % 3)) for n in range(150))
    chats += [long_chat[:149], long_chat, long_chat[:70], long_chat, long_chat[1:]]
    rows = [
        (c, 10 * n + c, *turn)
        for c, chat in enumerate(chats)
        for n, turn in enumerate(chat)
    ]
    rng.shuffle(rows)

    prefixes = {chat[:n] for chat in chats for n in range(len(chat))}
    expected = [
        (
            chats.index(chat),
            len(chat),
            chats.count(chat),
            "".join(f"{r}:{t};" for r, t in chat),
        )
        for chat in set(chats) - prefixes
    ]
    result_df = format_chats(table(spark, SCHEMA, rows), PLAIN_TEMPLATE)
    assert_rows(result_df.select("conv_id", "n_turns", "copies", "text"), *expected)


def test_rendering_marks_assistant_spans(spark):
    turns = [
        ("system", "Be kind."),
        ("user", "😀?"),
        ("assistant", "Ja!"),
        ("assistant", ""),
    ]
    turns_df = table(spark, SCHEMA, [(1, n, *turn) for n, turn in enumerate(turns)])
    [(text, spans)] = collect_rows(format_chats(turns_df), "text", "learned")
    assert text == "".join(
        f"<|im_start|>{role}\n{content}<|im_end|>\n" for role, content in turns
    )
    span_texts = [text[span["start"] : span["end"]] for span in spans]
    assert span_texts == ["Ja!<|im_end|>", "<|im_end|>"]


def test_handles_edge_case_rows_and_splits_into_parts(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 5, None, None),
        (1, 5, None, None),
        (1, -1, "user", long_text),
    ]
    rows += [(None, 0, "user", "lost"), (2, 0, "ab", "c"), (3, 0, "a", "bc")]
    rows += [(4, 0, "user", "one"), (4, 0, "user", "two")]
    result_df = format_chats(
        with_clashing_columns(table(spark, SCHEMA, rows)),
        PLAIN_TEMPLATE,
        turns_per_part=2,
    )
    texts = {
        (c, part): text
        for c, part, text in collect_rows(result_df, "conv_id", "part", "text")
    }
    assert texts.pop((4, 0)) in ("user:one;user:two;", "user:two;user:one;")
    assert texts == {
        (1, 0): f"user:{long_text};unknown:;",
        (1, 1): "user:last;",
        (2, 0): "ab:c;",
        (3, 0): "a:bc;",
    }
