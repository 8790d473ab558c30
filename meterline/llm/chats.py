"""Repair conversation role sequences at minimum edit cost and render them for training.

Long conversations are split into parts. Each part is reduced to a state-to-state cost matrix, the
matrices determine the boundary states between parts, and each part is then repaired independently.
The total cost equals that of repairing the whole conversation, and no task holds more than one
part.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from meterline.llm.frames import SPANS_TYPE, ColumnBatch, map_batches, store
from meterline.llm.turn_automaton import (
    ASSISTANT,
    TRANSITION_INSERTIONS,
    FINAL_INSERTIONS,
    ROLE_NAMES,
    START,
    UNKNOWN,
    RepairCosts,
    across,
)
from meterline.llm.words import merge_spans
from meterline.operators.frames import join_null_safe
from meterline.operators.timeline import Timeline, position

_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "lot")
_MATRIX_TYPE = "array<array<double>>"
_COUNT_COLUMNS = ("n_turns", "n_messages", "n_merged", "n_relabelled", "n_inserted")
_RESULT_SCHEMA = ", ".join(
    ["conv_id bigint, part bigint", *(f"{name} bigint" for name in _COUNT_COLUMNS)]
    + [f"cost double, roles array<string>, text string, assistant_spans {SPANS_TYPE}"]
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat message format: `opening`, role, newline, content, `closing`, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    between_merged: str = "\n\n"

    def escape(self, content: str) -> str:
        """Insert a space into any template marker in the content to prevent message injection."""
        for marker in (self.opening, self.closing):
            content = content.replace(marker, f"{marker[0]} {marker[1:]}")
        return content


def format_chats(
    turns_df: DataFrame,
    costs: RepairCosts = RepairCosts(),
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Repair each conversation by merging, relabelling or inserting empty turns, then render it.

    `turns_df` must have `conv_id`, `turn` (the turn number), `role` and `text`; other columns are
    ignored. Returns one row per conversation, or per `part` of up to `part_turns` turns.
    Concatenating the parts' texts in order gives the full conversation. Each row has counts of
    turns, messages and each edit type, the edit `cost`, the message `roles`, the rendered `text`,
    and `assistant_spans` (code point offsets for a loss mask). The spans cover assistant content
    and its closing marker, excluding inserted messages.

    Roles are trimmed and case-insensitive; null or unknown roles get the lowest-cost role. Null
    text is treated as empty, and text is never truncated. Duplicate rows are removed. Turns with a
    null number sort last, and ties are broken by role (system, user, assistant, other), then by
    text hash. Rows with a null `conv_id` form one conversation. An empty input produces an empty
    result.
    """
    if part_turns < 2:
        raise ValueError("part_turns must be at least 2")
    role = F.lower(F.trim("role"))
    text = F.coalesce("text", F.lit(""))
    role_codes = (F.when(role == name, code) for code, name in ROLE_NAMES.items())
    turns_df = turns_df.select(
        F.col("conv_id").cast("bigint"),
        F.col("turn").isNull().alias("unnumbered"),
        F.zeroifnull("turn").alias("turn"),
        F.coalesce(*role_codes, F.lit(UNKNOWN)).alias("role"),
        F.xxhash64(text).alias("lot"),
        text.alias("text"),
    )
    long_chats_df = store(
        turns_df.groupBy("conv_id").count().where(F.col("count") > part_turns)
    )
    max_turns = long_chats_df.agg(F.max("count")).first()[0]
    short_chat_turns_df = (
        join_null_safe(turns_df, long_chats_df, ["conv_id"], "left_anti")
        if max_turns
        else turns_df
    )
    parts_df = _with_default_boundary_states(
        _collect_turns_by_part(
            short_chat_turns_df.withColumn("part", F.lit(0).cast("bigint"))
        )
    )
    if max_turns:
        long_chat_turns_df = join_null_safe(
            turns_df, long_chats_df, ["conv_id"], "left_semi"
        ).distinct()
        parts_df = parts_df.unionByName(
            _split_into_parts(long_chat_turns_df, max_turns, costs, part_turns)
        )
    return _render_parts(parts_df, costs, template)


def _collect_turns_by_part(turns_df: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_set(F.struct(*_TURN_SORT_COLUMNS, "text"))
    ).alias("turns")
    return (
        turns_df.groupBy("conv_id", "part")
        .agg(sorted_turns)
        .select("conv_id", "part", F.col("turns.role").alias("sent"), "turns.text")
    )


def _with_default_boundary_states(parts_df: DataFrame) -> DataFrame:
    return parts_df.withColumns(
        {"first": F.lit(START), "last": F.lit(None).cast("int")}
    )


def _split_into_parts(
    turns_df: DataFrame, max_turns: int, costs: RepairCosts, part_turns: int
) -> DataFrame:
    numbered_df = (
        Timeline.of(turns_df, ["conv_id"], _TURN_SORT_COLUMNS)
        .annotate(number=position())
        .rows
    )
    parts_df = store(
        _collect_turns_by_part(
            numbered_df.withColumn("part", F.floor((F.col("number") - 1) / part_turns))
        )
    )
    matrix_by_role = {role: costs.of_turn(role) for role in (*ROLE_NAMES, UNKNOWN)}
    cost_matrix = _apply_row_udf(
        lambda input_roles: across([matrix_by_role[role] for role in input_roles]),
        _MATRIX_TYPE,
        "sent",
    )
    matrices_df = parts_df.select("conv_id", "part", cost_matrix.alias("matrix"))
    states_df = _compute_boundary_states(
        matrices_df, math.ceil(max_turns / part_turns), costs, part_turns
    )
    return join_null_safe(parts_df, states_df, ["conv_id", "part"])


def _compute_boundary_states(
    matrices_df: DataFrame, max_parts: int, costs: RepairCosts, group_size: int
) -> DataFrame:
    """Compute each part's `first` and `last` state.

    If there are more than `group_size` parts, their cost matrices are combined in groups and
    solved recursively.
    """
    groups_df = store(
        matrices_df.groupBy(
            "conv_id", F.floor(F.col("part") / group_size).alias("group")
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("part", "matrix")))["matrix"].alias(
                "steps"
            )
        )
        .withColumnRenamed("group", "part")
    )
    if max_parts > group_size:
        group_matrices_df = groups_df.select(
            "conv_id",
            "part",
            _apply_row_udf(across, _MATRIX_TYPE, "steps").alias("matrix"),
        )
        group_states_df = _compute_boundary_states(
            group_matrices_df, math.ceil(max_parts / group_size), costs, group_size
        )
        groups_df = join_null_safe(groups_df, group_states_df, ["conv_id", "part"])
    else:
        groups_df = _with_default_boundary_states(groups_df)

    def find_boundaries(
        matrices: list, first_state: int, last_state: int | None
    ) -> list[tuple]:
        inner_states = costs.cheapest_path(matrices, first_state, last_state)[0][:-1]
        return list(zip([first_state, *inner_states], [*inner_states, last_state]))

    states = _apply_row_udf(
        find_boundaries,
        "array<struct<first: int, last: int>>",
        "steps",
        "first",
        "last",
    )
    exploded_df = groups_df.select(
        "conv_id", "part", F.posexplode(states).alias("place", "states")
    )
    return exploded_df.select(
        "conv_id",
        (F.col("part") * group_size + F.col("place")).alias("part"),
        "states.*",
    )


def _apply_row_udf(function: Callable, result_type: str, *columns: str) -> Column:
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(function, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return F.arrow_udf(apply, result_type)(*columns)


def _render_parts(
    parts_df: DataFrame, costs: RepairCosts, template: ChatTemplate
) -> DataFrame:
    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        matrix_by_role = {role: costs.of_turn(role) for role in (*ROLE_NAMES, UNKNOWN)}

        @lru_cache(4096)
        def repair_roles(
            input_roles: tuple[int, ...], first_state: int, last_state: int | None
        ) -> tuple[list[int], float]:
            return costs.cheapest_path(
                [matrix_by_role[role] for role in input_roles], first_state, last_state
            )

        for batch in batches:
            for start in range(0, len(batch), 512):
                output_rows = []
                for part in batch.slice(start, 512).to_pylist():
                    roles, cost = repair_roles(
                        tuple(part["sent"]), part["first"], part["last"]
                    )
                    output_rows.append(
                        {
                            **part,
                            **_render_part(part, roles, costs, template),
                            "cost": cost,
                        }
                    )
                yield {
                    name: [row[name] for row in output_rows] for name in output_rows[0]
                }

    return map_batches(parts_df, render_batches, _RESULT_SCHEMA)


def _render_part(
    part: dict, roles: Sequence[int], costs: RepairCosts, template: ChatTemplate
) -> dict:
    """Render one part of a conversation using its repaired roles.

    A message stays open until the next one starts, because a merge may continue it across parts.
    """
    fragments = []
    spans = []
    message_roles = []
    counts = Counter(n_turns=len(roles))

    def write(fragment: str, include_in_loss: bool = False) -> None:
        if include_in_loss and fragment:
            spans.append((counts["written"], counts["written"] + len(fragment)))
        counts["written"] += len(fragment)
        fragments.append(fragment)

    def open_message(role: int) -> None:
        message_roles.append(ROLE_NAMES[role])
        write(f"{template.opening}{ROLE_NAMES[role]}\n")

    def close_message(state: int, inserted_roles: Sequence[int]) -> None:
        if state != START:
            write(template.closing, state == ASSISTANT)
            write("\n")
        for role in inserted_roles:
            open_message(role)
            write(f"{template.closing}\n")
        counts["n_inserted"] += len(inserted_roles)

    state = part["first"]
    for input_role, role, content in zip(part["sent"], roles, part["text"]):
        if costs.merges(state, role):
            counts["n_merged"] += 1
            write(template.between_merged, role == ASSISTANT)
        else:
            close_message(state, TRANSITION_INSERTIONS[state, role])
            open_message(role)
        counts["n_relabelled"] += input_role != role
        write(template.escape(content), role == ASSISTANT)
        state = role
    if part["last"] is None:
        close_message(state, FINAL_INSERTIONS[state])
    counts["n_messages"] = len(message_roles)
    rendered = {
        "roles": message_roles,
        "text": "".join(fragments),
        "assistant_spans": merge_spans(spans),
    }
    return {**rendered, **{name: counts[name] for name in _COUNT_COLUMNS}}
