"""Format conversations for training, repairing invalid role sequences at minimum cost.

A state machine defines the allowed role transitions. Dynamic programming finds the cheapest edits
that make a conversation valid: merging a turn into the previous message, relabelling its role or
inserting empty messages. No text is ever dropped.
"""

import math
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    lower,
    sort_array,
    struct,
    trim,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.functions.labels import recode
from marketlens.functions.numbers import whole_quotient
from marketlens.llm.arrays import Batches
from marketlens.llm.tables import text_or_empty
from marketlens.operators.joins import join_null_safe, lookup_join
from marketlens.operators.ordering import build_ordered_groups
from marketlens.operators.ranking import with_row_number
from marketlens.sources.scratch import materialize

START_STATE = "start"

# Allowed role transitions, and the role aliases that data sets commonly use.
_ALLOWED_TRANSITIONS = {
    START_STATE: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user",),
}
_ROLE_ALIASES = {
    "human": "user",
    "bot": "assistant",
    "gpt": "assistant",
    "model": "assistant",
}
_TURN_SORT_COLUMNS = ["unnumbered", "turn", "role", "fingerprint"]
_ROWS_PER_BATCH = 256
_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, n_turns int, merges int, relabels int, insertions int, "
    "cost double, text string, messages array<struct<role: string, turns: int, start: int, "
    "stop: int>>, continues boolean"
)


class _RepairStep(NamedTuple):
    """A transition to `state`, preceded by an empty message for each role in `inserted`."""

    state: str
    cost: float
    inserted: tuple[str, ...] = ()
    merged: bool = False


@dataclass(frozen=True)
class TurnRules:
    """The role state machine and the cost of each repair type. The state is the last role seen."""

    followers: Mapping[str, Sequence[str]] = field(
        default_factory=_ALLOWED_TRANSITIONS.copy
    )
    last_roles: Sequence[str] = ("assistant",)
    aliases: Mapping[str, str] = field(default_factory=_ROLE_ALIASES.copy)
    merge_cost: float = 2
    relabel_cost: float = 3
    insert_cost: float = 4

    def moves(self, state: str, role: str | None) -> Iterator[_RepairStep]:
        """Yield every possible transition from `state` for a turn labelled `role`."""
        if state != START_STATE:
            relabel_penalty = self.relabel_cost * (role != state)
            yield _RepairStep(state, self.merge_cost + relabel_penalty, merged=True)
        for target, path in self._routes(state).items():
            relabel_penalty = self.relabel_cost * (role != target)
            yield _RepairStep(
                target, self.insert_cost * (len(path) - 1) + relabel_penalty, path[:-1]
            )

    def ending(self, state: str) -> _RepairStep:
        """Return the minimum-cost step that ends the conversation from `state`."""
        paths = {**self._routes(state), state: ()}
        final_steps = (
            _RepairStep(role, self.insert_cost * len(paths[role]), paths[role])
            for role in self.last_roles
            if role in paths
        )
        return min(
            final_steps,
            key=lambda step: step.cost,
            default=_RepairStep(state, math.inf),
        )

    def _routes(self, state: str) -> dict[str, tuple[str, ...]]:
        """Find the shortest valid path from `state` to each role by breadth-first search."""
        paths, queue = {}, deque([(state, ())])
        while queue:
            current_state, path = queue.popleft()
            for role in self.followers[current_state]:
                if role not in paths:
                    paths[role] = (*path, role)
                    queue.append((role, paths[role]))
        return paths


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and the separator between merged turns. Defaults to ChatML."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    separator: str = "\n\n"


DEFAULT_RULES = TurnRules()
CHAT_ML = ChatTemplate()


def format_conversations(
    conversations: DataFrame,
    rules: TurnRules = DEFAULT_RULES,
    template: ChatTemplate = CHAT_ML,
    part_turns: int = 2048,
    *,
    in_parts: bool = False,
) -> DataFrame:
    """Repair and render the turns (`conv_id`, `turn`, `role`, `text`) of each conversation.

    Returns the rendered `text`, the repair counts, their total `cost` and `messages`. Each message
    has the character offsets of its content and its number of `turns` (0 if it was inserted).
    Build loss masks from these offsets, since a turn's text may itself contain template markers.

    By default, each conversation produces one row regardless of length. Conversations with more
    than `part_turns` turns are repaired across several tasks, still at the global minimum cost.
    Set `in_parts` for conversations too large for one row: concatenating the texts in `part` order
    gives the full text, and `continues` marks a part that starts inside the previous part's last
    message.

    Duplicate rows count once. Null turn numbers sort last, and ties are broken by role and text
    hash. Null text is treated as empty, null or unknown roles are always relabelled, and rows with
    a null `conv_id` form one conversation.
    """
    repairer = _Repairer(rules, template)
    turns = _normalize_turns(conversations, rules)
    long_ids = materialize(
        turns.groupBy("conv_id").count().where(col("count") > part_turns)
    )
    if long_ids.isEmpty():
        formatted = _flat_map_rows(
            _as_single_part(turns), repairer.render, _FORMATTED_SCHEMA
        )
    else:
        joined = lookup_join(turns, long_ids, ["conv_id"])
        is_short = col("count").isNull()
        parts = _split_into_parts(
            joined.where(~is_short).drop("count"), repairer, part_turns
        )
        short_df = _flat_map_rows(
            _as_single_part(joined.where(is_short)), repairer.render, _FORMATTED_SCHEMA
        )
        long_df = _flat_map_rows(parts, repairer.render, _FORMATTED_SCHEMA)
        formatted = short_df.union(long_df if in_parts else _merge_parts(long_df))
    return formatted if in_parts else formatted.drop("part", "continues")


def _normalize_turns(conversations: DataFrame, rules: TurnRules) -> DataFrame:
    role_map = {
        **{role: role for role in rules.followers if role != START_STATE},
        **rules.aliases,
    }
    return conversations.select(
        col("conv_id").cast("bigint"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        recode(lower(trim("role")), role_map).alias("role"),
        xxhash64(text_or_empty()).alias("fingerprint"),
        text_or_empty(),
    )


def _collect_sorted_turns() -> Column:
    return sort_array(collect_set(struct(*_TURN_SORT_COLUMNS, "text"))).alias("turns")


def _as_single_part(turns: DataFrame) -> DataFrame:
    """Collect each conversation into one part, entered at `START_STATE` with no fixed exit."""
    part_cols = {
        "part": lit(0),
        "entry": lit(START_STATE),
        "exit": lit(None).cast("string"),
    }
    return turns.groupBy("conv_id").agg(_collect_sorted_turns()).withColumns(part_cols)


def _split_into_parts(
    turns: DataFrame, repairer: "_Repairer", part_turns: int
) -> DataFrame:
    """Split long conversations into parts and assign each part its entry and exit states.

    Each part computes a state-to-state cost matrix. Only these small matrices are collected in a
    single task, which picks the minimum-cost path through all parts.
    """
    numbered = with_row_number(
        build_ordered_groups(
            materialize(turns.distinct()), ["conv_id"], _TURN_SORT_COLUMNS
        )
    )
    part = whole_quotient(col("position") - 1, lit(part_turns)).alias("part")
    parts = materialize(numbered.groupBy("conv_id", part).agg(_collect_sorted_turns()))
    costs = _flat_map_rows(
        parts.select("conv_id", "part", col("turns.role").alias("roles")),
        repairer.costs_between_states,
        "conv_id bigint, part bigint, costs array<array<double>>",
    )
    sorted_costs = sort_array(collect_list(struct("part", "costs")))
    boundary_states = _flat_map_rows(
        costs.groupBy("conv_id").agg(sorted_costs["costs"].alias("costs")),
        repairer.chain_parts,
        "conv_id bigint, part bigint, entry string, exit string",
    )
    return join_null_safe(parts, boundary_states, ["conv_id", "part"])


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Merge the rendered parts of each conversation into one row."""

    def concat_parts(pieces: Sequence[dict], **totals: Any) -> Iterator[dict]:
        messages, offset = [], 0
        for part in pieces:
            for index, message in enumerate(part["messages"]):
                if index or not part["continues"]:
                    messages.append(
                        {**message, "turns": 0, "start": offset + message["start"]}
                    )
                messages[-1]["turns"] += message["turns"]
                messages[-1]["stop"] = offset + message["stop"]
            offset += len(part["text"])
        yield {
            **totals,
            "text": "".join(part["text"] for part in pieces),
            "messages": messages,
        }

    sorted_parts = sort_array(
        collect_list(struct("part", "continues", "text", "messages"))
    )
    sum_columns = ["n_turns", "merges", "relabels", "insertions", "cost"]
    aggregated = parts.groupBy("conv_id").agg(
        sorted_parts.alias("pieces"), *(F.sum(name).alias(name) for name in sum_columns)
    )
    return _flat_map_rows(aggregated, concat_parts, _FORMATTED_SCHEMA)


def _flat_map_rows(
    df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map `func` over the rows of `df`, passing each row's columns as keyword arguments."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                results = [result for row in rows for result in func(**row)]
                yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return df.mapInArrow(map_batches, schema)


class _MinCostPaths:
    """Viterbi search from `entry` to each state. Each step maps a state to its transitions."""

    def __init__(
        self, entry: str, steps: Iterable[Mapping[str, Sequence[_RepairStep]]]
    ) -> None:
        self.costs = {entry: 0.0}
        self._choices = []
        for transitions in steps:
            costs, backpointers = {}, {}
            for state, path_cost in self.costs.items():
                for step in transitions[state]:
                    if path_cost + step.cost < costs.get(step.state, math.inf):
                        costs[step.state], backpointers[step.state] = (
                            path_cost + step.cost,
                            (state, step),
                        )
            self.costs = costs
            self._choices.append(backpointers)

    def to(self, state: str) -> list[_RepairStep]:
        path = []
        for backpointers in reversed(self._choices):
            state, step = backpointers[state]
            path.append(step)
        return path[::-1]


class _Repairer:
    """Executor-side logic to repair and render a conversation or one of its parts."""

    def __init__(self, rules: TurnRules, template: ChatTemplate) -> None:
        self._states = list(rules.followers)
        self._template = template
        self._endings = {state: rules.ending(state) for state in self._states}
        self._steps = {
            role: {state: list(rules.moves(state, role)) for state in self._states}
            for role in (*self._states, None)
        }

    def costs_between_states(
        self, roles: Sequence[str | None], **key: Any
    ) -> Iterator[dict]:
        entry_costs = (
            _MinCostPaths(entry, map(self._steps.get, roles)).costs
            for entry in self._states
        )
        cost_matrix = [
            [costs.get(state, math.inf) for state in self._states]
            for costs in entry_costs
        ]
        yield {**key, "costs": cost_matrix}

    def chain_parts(
        self, conv_id: int | None, costs: Sequence[Sequence]
    ) -> Iterator[dict]:
        steps = (
            {
                entry: list(map(_RepairStep, self._states, row))
                for entry, row in zip(self._states, matrix)
            }
            for matrix in costs
        )
        boundaries = [
            step.state
            for step in self._to_the_end(_MinCostPaths(START_STATE, steps))[:-1]
        ]
        for part, (entry, exit_state) in enumerate(
            zip([START_STATE, *boundaries], [*boundaries, None])
        ):
            yield {"conv_id": conv_id, "part": part, "entry": entry, "exit": exit_state}

    def render(self, turns: Sequence[dict], **part: Any) -> Iterator[dict]:
        is_last = part["exit"] is None
        paths = _MinCostPaths(
            part["entry"], (self._steps[turn["role"]] for turn in turns)
        )
        steps = self._to_the_end(paths) if is_last else paths.to(part["exit"])
        builder = _TextBuilder(self._template, is_open=part["entry"] != START_STATE)
        for turn, step in zip(turns, steps):
            builder.begin(
                step.inserted if step.merged else (*step.inserted, step.state)
            )
            builder.add_turn(turn["text"], step)
        if is_last:
            steps.append(self._endings[steps[-1].state])
            builder.begin(steps[-1].inserted)
            builder.close()
        yield {
            **part,
            "n_turns": len(turns),
            "merges": sum(step.merged for step in steps),
            "relabels": sum(
                turn["role"] != step.state for turn, step in zip(turns, steps)
            ),
            "insertions": sum(len(step.inserted) for step in steps),
            "cost": sum(step.cost for step in steps),
            "text": "".join(builder.fragments),
            "messages": builder.messages,
            "continues": steps[0].merged,
        }

    def _to_the_end(self, paths: _MinCostPaths) -> list[_RepairStep]:
        totals = {
            state: cost + self._endings[state].cost
            for state, cost in paths.costs.items()
        }
        return paths.to(min(totals, key=totals.get))


class _TextBuilder:
    """Builds the text of one part. `is_open` means the previous part left a message unclosed."""

    def __init__(self, template: ChatTemplate, *, is_open: bool) -> None:
        self.fragments, self.messages = [], []
        self._template = template
        self._is_open = is_open
        self._length = 0

    def begin(self, roles: Iterable[str]) -> None:
        for role in roles:
            self.close()
            self._write(self._template.opening.format(role=role))
            self._note_message(role)
            self._is_open = True

    def add_turn(self, text: str, step: _RepairStep) -> None:
        if not self.messages:
            self._note_message(step.state)
        self._write(self._template.separator + text if step.merged else text)
        self.messages[-1]["turns"] += 1
        self.messages[-1]["stop"] = self._length

    def close(self) -> None:
        if self._is_open:
            self._write(self._template.closing)

    def _note_message(self, role: str) -> None:
        offset = self._length
        self.messages.append(
            {"role": role, "turns": 0, "start": offset, "stop": offset}
        )

    def _write(self, fragment: str) -> None:
        self.fragments.append(fragment)
        self._length += len(fragment)
