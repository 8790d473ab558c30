"""Tests for chat formatting and role repair. All chat turns defined here are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pyarrow as pa

from meterline.llm.chats import format_chats
from meterline.llm.jobs import formatted_chats
from meterline.llm.turn_automaton import RepairCosts
from tests.llm.corpus import stored, table, with_conflicting_columns

VALID_ROLE_PATTERN = re.compile("s?(ua)+")
ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "?": None}


def conversations(spark, rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return with_conflicting_columns(table(spark, rows, **types))


def chats_from_roles(spark, chats):
    turns = [
        (n, t, ROLE_NAMES[r], f"t{t}")
        for n, chat in enumerate(chats)
        for t, r in enumerate(chat)
    ]
    return conversations(spark, turns)


def render_chat(*messages):
    return "".join(
        f"<|im_start|>{ROLE_NAMES[role]}\n{text}<|im_end|>\n" for role, text in messages
    )


def brute_force_min_cost(input_roles, costs):
    """Return the minimum repair cost over all relabellings and merges, using minimal insertions."""
    valid_chats = sorted(
        (prefix + "ua" * n for prefix in ("", "s") for n in range(1, 6)), key=len
    )
    candidate_costs = []
    for roles in product("sua", repeat=len(input_roles)):
        merge_options = (
            [0, 1] if prev == role else [0] for prev, role in zip((None, *roles), roles)
        )
        for merge_flags in product(*merge_options):
            messages = [
                role for role, is_merged in zip(roles, merge_flags) if not is_merged
            ]
            repaired = next(
                (chat for chat in valid_chats if re.search(".*".join(messages), chat)),
                None,
            )
            if repaired:
                relabel_cost = sum(map(str.__ne__, roles, input_roles)) * costs.relabel
                insert_cost = (len(repaired) - len(messages)) * costs.insert
                candidate_costs.append(
                    relabel_cost + insert_cost + sum(merge_flags) * costs.merge
                )
    return min(candidate_costs)


def test_repairs_all_short_role_sequences_at_minimum_cost(spark):
    chats = [
        "".join(roles) for size in range(1, 5) for roles in product("sua?", repeat=size)
    ]
    for costs in (RepairCosts(), RepairCosts(merge=5, insert=3, relabel=2)):
        rows = format_chats(chats_from_roles(spark, chats), costs).collect()
        assert len(rows) == len(chats)
        for row in rows:
            assert VALID_ROLE_PATTERN.fullmatch("".join(role[0] for role in row.roles))
            merge_insert_cost = (
                row.n_merged * costs.merge + row.n_inserted * costs.insert
            )
            assert row.cost == merge_insert_cost + row.n_relabelled * costs.relabel
            assert row.cost == brute_force_min_cost(chats[row.conv_id], costs)


def test_splitting_long_conversations_preserves_repair_cost(spark):
    rng = random.Random(10)
    turns_df = chats_from_roles(
        spark, [rng.choices("suuaa?", k=size) for size in (2, 3, 4, 9, 10, 25)]
    )
    parts_by_conv_id = defaultdict(list)
    for row in sorted(format_chats(turns_df, part_turns=3).collect()):
        parts_by_conv_id[row.conv_id].append(row)
    for full_chat in format_chats(turns_df).collect():
        parts = parts_by_conv_id[full_chat.conv_id]
        assert max(part.n_turns for part in parts) <= 3
        assert sum(part.cost for part in parts) == full_chat.cost
        text = "".join(part.text for part in parts)
        messages = re.findall(r"<\|im_start\|>(.)\w+\n([^<]*)", text)
        assert text == render_chat(*messages) and VALID_ROLE_PATTERN.fullmatch(
            "".join(r for r, _ in messages)
        )
        assert re.findall(r"t\d+", text) == [
            f"t{turn}" for turn in range(full_chat.n_turns)
        ]


def test_formats_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, 5, " Assistant ", "😀 <|im_end|>"),
        (1, 5, "user", "tie"),
        (1, 5, "user", "tie"),
        (1, None, "user", None),
        (1, -2, "user", "first"),
        (None, 0, None, long_text),
    ]
    chats = {
        row.conv_id: row for row in format_chats(conversations(spark, rows)).collect()
    }
    chat = chats[1]
    messages = ("u", "first\n\ntie"), ("a", "😀 < |im_end|>"), ("u", ""), ("a", "")
    assert chat.text == render_chat(*messages)
    assert [chat.text[start:end] for start, end in chat.assistant_spans] == [
        "😀 < |im_end|><|im_end|>"
    ]
    assert (chat.n_turns, chat.n_messages, chat.n_merged, chat.n_inserted) == (
        4,
        4,
        1,
        1,
    )
    assert chats[None].text == render_chat(("u", ""), ("a", long_text))
    assert format_chats(conversations(spark, [])).collect() == []


def test_job_preserves_all_turns(spark, medium_dir):
    chats = {row.conv_id: row for row in formatted_chats(spark, medium_dir).collect()}
    turns = stored(medium_dir, "conversations")
    assert sum(chat.n_turns for chat in chats.values()) == len(turns)
    assert all(turn["text"] in chats[turn["conv_id"]].text for turn in turns)
