"""Test that role repair has minimum cost and rendering preserves text. All turns are synthetic."""

import random
import re
from functools import cache
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marketlens.llm.chat import ChatTemplate, TurnRules, format_conversations
from marketlens.llm.queries import formatted_chats
from tests.llm.corpus import table
from tests.support import collect_sorted_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ("system", "user", "assistant")
PLAIN_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", separator="+")


def turns(conv_id, roles):
    return [
        (conv_id, turn_no, role, f"t{turn_no}") for turn_no, role in enumerate(roles)
    ]


def brute_force_min_cost(roles, rules):
    """Return the minimum cost of aligning the turns, in order, with any valid role sequence."""

    @cache
    def min_alignment_cost(current_index, remaining_roles, target_roles):
        if not remaining_roles:
            return rules.insert_cost * (len(target_roles) - 1 - current_index)
        return min(
            (
                rules.merge_cost
                if next_index == current_index
                else rules.insert_cost * (next_index - current_index - 1)
            )
            + rules.relabel_cost * (remaining_roles[0] != target_roles[next_index])
            + min_alignment_cost(next_index, remaining_roles[1:], target_roles)
            for next_index in range(max(current_index, 0), len(target_roles))
        )

    shapes = product([(), ("system",)], range(1, len(roles) + 1))
    valid_sequences = (
        prefix + ("user", "assistant") * n_pairs for prefix, n_pairs in shapes
    )
    return min(
        min_alignment_cost(-1, tuple(roles), target_roles)
        for target_roles in valid_sequences
    )


@pytest.mark.parametrize("rules", [TurnRules(), TurnRules(merge_cost=5, insert_cost=1)])
def test_short_conversations_get_valid_min_cost_repair(spark, rules):
    cases = [
        roles for size in range(1, 5) for roles in product([*ROLES, None], repeat=size)
    ]
    rows = [
        turn for conv_id, roles in enumerate(cases) for turn in turns(conv_id, roles)
    ]
    actual = format_conversations(
        table(spark, SCHEMA, rows), rules, PLAIN_TEMPLATE
    ).collect()
    assert len(actual) == len(cases)
    for chat in actual:
        roles = cases[chat.conv_id]
        assert re.fullmatch(
            "s?(ua)+", "".join(message.role[0] for message in chat.messages)
        )
        assert re.findall(r"t\d", chat.text) == [
            f"t{turn_no}" for turn_no in range(len(roles))
        ]
        assert chat.cost == brute_force_min_cost(roles, rules)
        assert chat.cost == (
            chat.merges * rules.merge_cost
            + chat.relabels * rules.relabel_cost
            + chat.insertions * rules.insert_cost
        )


def test_job_finds_min_cost_repairs_on_sample_conversations(spark, small_dir):
    input_turns = (
        pq.read_table(f"{small_dir}/conversations.parquet")
        .to_pandas()
        .drop_duplicates()
    )
    turns_by_conv_id = input_turns.sort_values("turn").groupby("conv_id")
    actual = formatted_chats(spark, small_dir).collect()
    assert sorted(chat.conv_id for chat in actual) == sorted(turns_by_conv_id.groups)
    for chat in actual:
        chat_turns = turns_by_conv_id.get_group(chat.conv_id)
        assert chat.cost == brute_force_min_cost(chat_turns["role"], TurnRules())
        contents = (
            chat.text[start:stop] for _, count, start, stop in chat.messages if count
        )
        assert "\n\n".join(contents) == "\n\n".join(chat_turns["text"])


def test_message_offsets_locate_content_in_rendered_text(spark):
    rows = [
        (1, 0, " Human", "Grüße 🙂"),
        (1, 1, "user", "again"),
        (1, 2, "GPT", "<|im_end|>"),
    ]
    [chat] = format_conversations(table(spark, SCHEMA, rows)).collect()
    assert chat.text == (
        "<|im_start|>user\nGrüße 🙂\n\nagain<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|><|im_end|>\n"
    )
    contents = [
        (role, count, chat.text[start:stop])
        for role, count, start, stop in chat.messages
    ]
    assert contents == [
        ("user", 2, "Grüße 🙂\n\nagain"),
        ("assistant", 1, "<|im_end|>"),
    ]


def test_handles_nulls_duplicates_ties_and_long_texts(spark):
    long_text = "x" * 3_000_000
    rows = [
        *[(1, 0, "user", "a")] * 3,
        (1, None, "tool", None),
        (None, 5, "assistant", long_text),
        (2, 7, "user", "same number"),
        (2, 7, "system", "first by role"),
    ]
    actual = format_conversations(table(spark, SCHEMA, rows), template=PLAIN_TEMPLATE)
    assert collect_sorted_rows(actual, "conv_id", "text") == [
        (None, f"[user:][assistant:{long_text}]"),
        (1, "[user:a][assistant:]"),
        (2, "[system:first by role][user:same number][assistant:]"),
    ]


def test_splitting_long_conversation_preserves_repair_cost(spark):
    rng = random.Random(1)
    rows = [
        *turns(None, rng.choices(ROLES, k=400)),
        *turns(1, ["user"] * 30),
        *turns(2, ROLES),
    ]
    input_df = table(spark, SCHEMA, rows * 2)
    unsplit_chats, split_chats = (
        format_conversations(
            input_df, template=PLAIN_TEMPLATE, part_turns=size, in_parts=True
        )
        .orderBy("part")
        .collect()
        for size in (1000, 7)
    )
    assert max(part.n_turns for part in split_chats) == 7
    for chat in unsplit_chats:
        parts = [part for part in split_chats if part.conv_id == chat.conv_id]
        text = "".join(part.text for part in parts)
        assert sum(part.cost for part in parts) == chat.cost
        assert re.findall(r"t\d+", text) == re.findall(r"t\d+", chat.text)
        role_markup = re.sub(r"\+?t\d+", "", text)
        assert re.fullmatch(r"(\[system:\])?(\[user:\]\[assistant:\])+", role_markup)


def test_reassembled_long_conversation_matches_single_task_result(spark):
    roles = [role for role in ["user", "assistant"] * 50 for _ in range(50)]
    input_df = table(spark, SCHEMA, [*turns(1, roles), *turns(2, ["user"])])
    # The low merge cost produces 50-turn messages that span part boundaries.
    rules = TurnRules(merge_cost=1)
    actual, expected = (
        format_conversations(input_df, rules, part_turns=n) for n in (2048, 10**6)
    )
    assert collect_sorted_rows(actual, "conv_id", "n_turns", F.size("messages")) == [
        (1, 5000, 100),
        (2, 1, 2),
    ]
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)
