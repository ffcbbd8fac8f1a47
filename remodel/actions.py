"""Migration actions: what a mapping asks for, checked before any job runs.

A mapping is a JSON object ``{"systemType", "name", "actions": [...]}``. Each
action has an optional ``order``, a ``type`` (``ci``, ``ci_property`` or
``task``), an ``action`` (``create``, ``update``, ``delete`` or ``copy``), an
optional ``message``, string ``properties`` and, for task updates, a list of
field edits (``contentActions``). Actions run sorted stably by ``order``; a
missing order is the action's 1-based list position. Enum words ignore case,
property keys do not.

:func:`Mapping.from_json` builds the action list; :meth:`Mapping.check` checks
every action, argument and constant up front so that a bad mapping fails before
any table is touched.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from remodel.functions import edits as _edits
from remodel.functions import values

DEPLOY = "deploy"
RELEASE = "release"

CI = "ci"
PROPERTY = "ci_property"
TASK = "task"

# Which (type, action) pairs each layout supports.
VALID_PAIRS = {
    DEPLOY: {(CI, "update"), (CI, "copy"), (CI, "delete"),
             (PROPERTY, "create"), (PROPERTY, "update"), (PROPERTY, "delete")},
    RELEASE: {(CI, "update"), (TASK, "update")},
}

# Required non-blank arguments per (type, action).
REQUIRED = {
    (CI, "update"): ("oldValue", "newValue"),
    (CI, "copy"): ("oldValue", "newValue", "newNameSuffix"),
    (CI, "delete"): ("ciName",),
    (PROPERTY, "create"): ("ciName", "propertyName"),
    (PROPERTY, "update"): ("ciName", "oldValue", "newValue"),
    (PROPERTY, "delete"): ("ciName", "propertyName"),
    (TASK, "update"): ("taskParentType", "oldValue", "newValue"),
}


class MappingError(ValueError):
    """A mapping that cannot run: the step and the reason are in the message."""

    def __init__(self, step: int | None, reason: str):
        super().__init__(f"step {step}: {reason}" if step else reason)
        self.step = step
        self.reason = reason


@dataclass(frozen=True)
class Action:
    """One action of a mapping, with its 1-based ``step`` after sorting."""

    step: int
    order: int
    type: str
    action: str
    properties: dict
    message: str | None = None
    edits: tuple = ()
    shaped: bool = True

    @property
    def kind(self) -> str:
        return f"{self.type}.{self.action}"

    def arg(self, key: str) -> str | None:
        return values.as_text(self.properties.get(key))


@dataclass(frozen=True)
class Mapping:
    """A mapping: its layout (``deploy`` or ``release``) and sorted actions."""

    system_type: str
    name: str | None
    actions: tuple = field(default_factory=tuple)

    @staticmethod
    def from_json(body: str | dict, system_type: str | None = None) -> "Mapping":
        doc = json.loads(body) if isinstance(body, str) else body
        if not isinstance(doc, dict):
            raise MappingError(None, "a mapping must be a JSON object")
        system = (system_type or doc.get("systemType") or "").strip().lower()
        raw_actions = doc.get("actions") or []
        if not isinstance(raw_actions, list):
            raise MappingError(None, "actions must be a list")
        keyed = []
        for pos, raw in enumerate(raw_actions, start=1):
            raw = raw if isinstance(raw, dict) else {}
            order = raw.get("order")
            try:
                order = pos if order is None else int(order)
            except (TypeError, ValueError):
                order = pos
            keyed.append((order, pos, raw))
        keyed.sort(key=lambda item: item[0])  # stable: ties keep list order
        actions = []
        for step, (order, _pos, raw) in enumerate(keyed, start=1):
            edit_list, arguments = raw.get("contentActions") or [], raw.get("properties") or {}
            shaped = isinstance(edit_list, list) and isinstance(arguments, dict)
            actions.append(Action(
                step=step,
                order=order,
                type=str(raw.get("type") or "").strip().lower(),
                action=str(raw.get("action") or "").strip().lower(),
                properties=dict(arguments) if shaped else {},
                message=values.as_text(raw.get("message")),
                edits=tuple(e if isinstance(e, dict) else {} for e in edit_list) if shaped else (),
                shaped=shaped,
            ))
        return Mapping(system, doc.get("name"), tuple(actions))

    def first_problem(self) -> MappingError | None:
        """The first invalid action in sorted order, or None when all are valid."""
        if self.system_type not in VALID_PAIRS:
            return MappingError(1 if self.actions else None, f"unknown system type {self.system_type!r}")
        for act in self.actions:
            try:
                check_action(act, self.system_type)
            except MappingError as exc:
                return exc
        return None

    def check(self) -> "Mapping":
        problem = self.first_problem()
        if problem is not None:
            raise problem
        return self

    def of_type(self, *types: str) -> list:
        return [a for a in self.actions if a.type in types]


def _need(act: Action, key: str) -> str:
    value = act.arg(key)
    if value is None or values.is_blank(value):
        raise MappingError(act.step, f"{act.kind} needs a non-blank {key!r}")
    return value


def prepared_edits(act: Action) -> tuple:
    """The task action's field edits, parsed; raises MappingError on the first bad one."""
    out = []
    for pos, raw in enumerate(act.edits, start=1):
        if not isinstance(raw.get("properties") or {}, dict):
            raise MappingError(act.step, f"field edit {pos}: properties must be an object")
        try:
            out.append(_edits.prepare_edit(values.as_text(raw.get("action")) or "",
                                           dict(raw.get("properties") or {})))
        except values.BadValue as exc:
            raise MappingError(act.step, f"field edit {pos}: {exc}") from exc
    return tuple(out)


def check_action(act: Action, system_type: str) -> None:
    """Check one action's shape, pair, required arguments and constants."""
    if not act.shaped:
        raise MappingError(act.step, "properties must be an object and contentActions a list")
    if (act.type, act.action) not in VALID_PAIRS[system_type]:
        raise MappingError(act.step, f"{act.kind} is not supported for {system_type}")
    for key in REQUIRED[(act.type, act.action)]:
        _need(act, key)
    if (act.type, act.action) == (PROPERTY, "create"):
        try:
            values.property_constant(act.properties)
        except values.BadValue as exc:
            raise MappingError(act.step, str(exc)) from exc
    if act.type == TASK:
        prepared_edits(act)
    elif act.edits:
        raise MappingError(act.step, "field edits belong to task actions only")


def validate_body(body: str, system_type: str | None = None) -> tuple[int, int | None]:
    """``(action count, first bad step or None)`` for one stored mapping body."""
    try:
        mapping = Mapping.from_json(body, system_type)
    except (MappingError, ValueError):
        return 0, 1
    problem = mapping.first_problem()
    return len(mapping.actions), (problem.step if problem else None)
