"""State machine for valid chat turn order, with minimum-cost repair of role sequences.

A valid chat is an optional system message followed by alternating user and assistant messages,
starting with a user and ending with an assistant. The state is the role of the last message.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

START, SYSTEM, USER, ASSISTANT = STATES = range(4)
UNKNOWN = 4
ROLE_NAMES = {SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}

# Empty messages to insert for each (current state, next role) transition.
TRANSITION_INSERTIONS = {
    (START, SYSTEM): (),
    (START, USER): (),
    (START, ASSISTANT): (USER,),
    (SYSTEM, USER): (),
    (SYSTEM, ASSISTANT): (USER,),
    (USER, USER): (ASSISTANT,),
    (USER, ASSISTANT): (),
    (ASSISTANT, USER): (),
    (ASSISTANT, ASSISTANT): (USER,),
}
# Empty messages to append to complete a chat, indexed by state.
FINAL_INSERTIONS = ((USER, ASSISTANT), (USER, ASSISTANT), (ASSISTANT,), ())

# Minimum transition cost between each pair of states over one or more turns.
Matrix = Sequence[Sequence[float]]


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit operation. A turn with an unknown role always incurs the relabel cost."""

    merge: float = 1.0
    insert: float = 2.0
    relabel: float = 3.0

    def merges(self, state: int, role: int) -> bool:
        """Return whether a turn with `role` merges into the last message. Ties favor merging."""
        return state == role and (role == SYSTEM or self.merge <= self.insert)

    def of_turn(self, original_role: int) -> Matrix:
        """Return the transition cost matrix for a single turn with `original_role`."""
        matrix = [[math.inf] * len(STATES) for _ in STATES]
        for state in STATES:
            for role in ROLE_NAMES:
                relabel_cost = self.relabel * (role != original_role)
                if self.merges(state, role):
                    matrix[state][role] = relabel_cost + self.merge
                elif (state, role) in TRANSITION_INSERTIONS:
                    matrix[state][role] = relabel_cost + self.insert * len(
                        TRANSITION_INSERTIONS[state, role]
                    )
        return matrix

    def cheapest_path(
        self, steps: Sequence[Matrix], start_state: int, end_state: int | None
    ) -> tuple[list[int], float]:
        """Return the state after each step of the minimum-cost (Viterbi) path, and its total cost.

        The path runs from `start_state` to `end_state`, or to the end of the chat if that is None.
        Ties go to the later role in the order system, user, assistant, comparing from the end.
        """
        costs, backpointers = [
            0 if state == start_state else math.inf for state in STATES
        ], []
        for step in steps:
            best_transitions = [
                min((costs[s] + step[s][state], -s) for s in STATES) for state in STATES
            ]
            costs = [cost for cost, _ in best_transitions]
            backpointers.append(
                [-neg_prev_state for _, neg_prev_state in best_transitions]
            )
        if end_state is None:
            costs = [
                cost + self.insert * len(insertions)
                for cost, insertions in zip(costs, FINAL_INSERTIONS)
            ]
            end_state = min(reversed(STATES), key=costs.__getitem__)
        path = [end_state]
        for prev_states in reversed(backpointers[1:]):
            path.append(prev_states[path[-1]])
        return path[::-1], costs[end_state]


def across(steps: Sequence[Matrix]) -> Matrix:
    """Combine the cost matrices of consecutive steps using the min-plus product."""
    product = steps[0]
    for step in steps[1:]:
        product = [
            [min(row[s] + step[s][end] for s in STATES) for end in STATES]
            for row in product
        ]
    return product
