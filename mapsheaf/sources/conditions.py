"""Pushdown predicates applied before decoding, specified as ``[name, comparison, value]``."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

_COMPARISONS = {
    "=": (operator.eq, pc.equal),
    "!=": (operator.ne, pc.not_equal),
    "<": (operator.lt, pc.less),
    "<=": (operator.le, pc.less_equal),
    ">": (operator.gt, pc.greater),
    ">=": (operator.ge, pc.greater_equal),
}


class Condition(NamedTuple):
    """A predicate that compares as strings if ``value`` is a string, else numerically. As in SQL, null never matches."""

    name: str
    comparison: str
    value: str | int | float

    @classmethod
    def of(cls, spec: Sequence) -> Condition:
        if (
            len(spec) != 3
            or spec[1] not in _COMPARISONS
            or not isinstance(spec[2], str | int | float)
        ):
            raise ValueError(
                f"A condition is [name, one of {' '.join(_COMPARISONS)}, value], not {spec!r}"
            )
        return cls(*spec)

    def holds_for(self, text: str | None) -> bool:
        """Evaluate the predicate on a single string, such as a partition value."""
        compare, _ = _COMPARISONS[self.comparison]
        try:
            return text is not None and compare(
                text if isinstance(self.value, str) else float(text), self.value
            )
        except ValueError:
            return False

    def mask(self, values: pa.Array) -> pa.BooleanArray:
        _, compare = _COMPARISONS[self.comparison]
        return compare(values, self.value).fill_null(False)
