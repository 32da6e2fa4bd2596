"""Minimum-cost repair of conversation role sequences using generalised LR (GLR) parsing (Tomita, 1985).

The parser explores all actions at once: every shift and reduction of the LR(0) automaton, and every way to keep,
relabel, delete or insert a turn. It uses a graph-structured stack: stacks share their lower nodes, and those with the
same top state are merged, keeping the minimum (cost, audit). The audit string has one letter per edit, in order.

Every grammar rule starts at the bottom of the stack, so the top state determines all valid continuations. Merging is
therefore lossless, and each segment of a conversation can be parsed independently, once per possible entry state.
"""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

START_SYMBOL = "Conversation"
# Role grammar. The terminals are s (system), u (user) and a (assistant).
RULES = (
    (START_SYMBOL, ()),
    (START_SYMBOL, ("Exchanges",)),
    ("Exchanges", ("Opening", "u", "a")),
    ("Exchanges", ("Exchanges", "u", "a")),
    ("Opening", ()),
    ("Opening", ("s",)),
)
VALID_ROLE_BIGRAMS = ("su", "ua", "au")
# Roles that an edit can assign to a turn.
NEW_ROLES = {"u": "user", "a": "assistant"}
# Per-turn defect codes. SOUND means no defect.
SOUND, BLANK, DUPLICATE, TRUNCATED = ".bdt"

# Sentinel state before the first turn and after the last turn of a conversation.
BOUNDARY_STATE = -1


class EditCosts(NamedTuple):
    """Edit costs and the penalty for retaining a truncated turn. Keeping is free; ``insert`` must be positive."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1


class Repair(NamedTuple):
    """An edit sequence with its total cost and, for each edit, the code of the resulting or deleted role."""

    cost: int = 0
    audit: str = ""
    roles: str = ""

    def then(self, cost: int, edit: str, role: str) -> "Repair":
        return Repair(self.cost + cost, self.audit + edit, self.roles + role)


class _Stack(NamedTuple):
    state: int
    below: "_Stack | None"


# LR(0) item: a rule's head, its body and the dot position.
_Item = tuple[str, tuple[str, ...], int]
# Maps each top state to the best repair that reaches it and the corresponding stack.
_StackTops = dict[int, tuple[Repair, _Stack]]


def _closure(items: list[_Item]) -> list[_Item]:
    for _, body, dot in items:
        items += [
            item
            for rule in RULES
            if (rule[0],) == body[dot : dot + 1] and (item := (*rule, 0)) not in items
        ]
    return sorted(items)


def _build_lr0_automaton() -> tuple[list[list[_Item]], dict[tuple[int, str], int]]:
    """Return the grammar's LR(0) states and the transition table, keyed by (state, symbol)."""
    states = [_closure([("", (START_SYMBOL,), 0)])]
    transitions = {}
    for state, items in enumerate(states):
        for symbol in sorted({body[dot] for _, body, dot in items if dot < len(body)}):
            kernel = [
                (head, body, dot + 1)
                for head, body, dot in items
                if body[dot : dot + 1] == (symbol,)
            ]
            if (next_items := _closure(kernel)) not in states:
                states.append(next_items)
            transitions[state, symbol] = states.index(next_items)
    return states, transitions


class RepairParser:
    def __init__(self, costs: EditCosts = EditCosts()):
        if costs.insert <= 0 or min(costs) < 0:
            raise ValueError(
                "No cost may be negative, and inserting must cost something."
            )
        self._costs = costs
        self._states, self._moves = _build_lr0_automaton()
        self._accepting = self._moves[0, START_SYMBOL]
        self._shifting = {state for state, symbol in self._moves if len(symbol) == 1}
        self._stacks = {0: _Stack(0, None)}
        for (state, _), next_state in self._moves.items():
            self._stacks.setdefault(next_state, _Stack(next_state, self._stacks[state]))

    def _merge(self, tops: _StackTops, stack: _Stack, repair: Repair) -> bool:
        """Add a stack and its reductions if it improves on the best repair for its state. Return whether it did."""
        if stack.state in tops and tops[stack.state][0] <= repair:
            return False
        tops[stack.state] = repair, stack
        for head, body, dot in self._states[stack.state]:
            if head and dot == len(body):
                base = stack
                for _ in body:
                    base = base.below
                self._shift(tops, base, head, repair)
        return True

    def _shift(
        self, tops: _StackTops, stack: _Stack, symbol: str, repair: Repair
    ) -> bool:
        state = self._moves.get((stack.state, symbol))
        return state is not None and self._merge(tops, _Stack(state, stack), repair)

    def _insert(self, tops: _StackTops) -> None:
        improved = True
        while improved:
            improved = False
            for repair, stack in list(tops.values()):
                for role in NEW_ROLES:
                    if (stack.state, role) in self._moves:
                        improved |= self._shift(
                            tops,
                            stack,
                            role,
                            repair.then(self._costs.insert, "I", role),
                        )

    def _read(self, tops: _StackTops, role: str, defect: str) -> _StackTops:
        next_tops = {}
        penalty = self._costs.truncated * (defect == TRUNCATED)
        for repair, stack in (tops[state] for state in tops.keys() & self._shifting):
            self._merge(next_tops, stack, repair.then(self._costs.delete, "D", role))
            if defect not in (BLANK, DUPLICATE):
                self._shift(next_tops, stack, role, repair.then(penalty, "K", role))
                for new_role in NEW_ROLES.keys() - {role}:
                    self._shift(
                        next_tops,
                        stack,
                        new_role,
                        repair.then(penalty + self._costs.rerole, "R", new_role),
                    )
        return next_tops

    def passages(
        self, roles: str, defects: str, is_first: bool, is_last: bool
    ) -> Iterator[tuple[int, int, Repair]]:
        """Yield the best repair of a segment of turns for each pair of entry and exit states.

        A conversation's first segment starts in ``BOUNDARY_STATE`` and its last segment ends there, so a segment
        that is both first and last yields exactly one result.
        """
        for entry_state in [0] if is_first else sorted(self._shifting):
            tops: _StackTops = {}
            self._merge(tops, self._stacks[entry_state], Repair())
            for role, defect in zip(roles, defects, strict=True):
                self._insert(tops)
                tops = self._read(tops, role, defect)
            if is_last:
                self._insert(tops)
            for state in (
                [self._accepting] if is_last else sorted(tops.keys() & self._shifting)
            ):
                yield BOUNDARY_STATE if is_first else entry_state, (
                    BOUNDARY_STATE if is_last else state
                ), tops[state][0]


def find_best_path(segments: Sequence[Sequence[Mapping[str, int]]]) -> list[int]:
    """Return the index of the transition to take in each segment, minimising total cost and breaking ties by audit.

    Each transition has an ``entry`` state, an ``exit`` state, a ``cost`` and an ``order``, which is the rank of its
    audit string within the segment.
    """
    suffix_scores = {BOUNDARY_STATE: (0, 0)}
    choices = []
    for transitions in reversed(segments):
        best = {}
        for index, transition in enumerate(transitions):
            if transition["exit"] in suffix_scores:
                cost, rank = suffix_scores[transition["exit"]]
                candidate = (
                    cost + transition["cost"],
                    (transition["order"], rank),
                    index,
                    transition["exit"],
                )
                best[transition["entry"]] = min(
                    candidate, best.get(transition["entry"], candidate)
                )
        ranks = sorted(rank for _, rank, _, _ in best.values())
        suffix_scores = {
            entry: (cost, ranks.index(rank))
            for entry, (cost, rank, _, _) in best.items()
        }
        choices.append({entry: candidate[2:] for entry, candidate in best.items()})
    path, state = [], BOUNDARY_STATE
    for choice in reversed(choices):
        index, state = choice[state]
        path.append(index)
    return path
