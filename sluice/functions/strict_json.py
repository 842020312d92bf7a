"""Reason for a JSON text that Spark's strict parser refused.

Spark's JSON-to-VARIANT parser rejects a text both when it is not valid JSON and
when an object repeats a key, and reports the two the same way.  The rejects table
must tell them apart, so texts the parser refused (a small share of a healthy
topic) are handed to this Arrow-batched helper.  Rows that parsed are passed as
null and cost nothing but the null in the batch.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Ship this module's code with the function instead of importing it on the
# workers, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAD_JSON = "bad_json"
DUPLICATE_KEY = "duplicate_key"


class _Duplicate:
    """Collects whether any object in one document repeats a key."""

    def __init__(self) -> None:
        self.seen = False

    def pairs(self, items: list[tuple[str, object]]) -> dict:
        keys = [k for k, _ in items]
        if len(set(keys)) != len(keys):
            self.seen = True
        return dict(items)


def _reject_constant(name: str) -> None:
    # NaN, Infinity and -Infinity are not JSON (RFC 8259).
    raise ValueError(name)


def refusal_reason(text: str | None) -> str | None:
    """'bad_json' unless ``text`` is one standard JSON object; else
    'duplicate_key' when some object in it repeats a key; else 'bad_json' for a
    valid text the engine still cannot represent (a number outside its range)."""
    if text is None:
        return None
    dup = _Duplicate()
    try:
        value = json.loads(text, object_pairs_hook=dup.pairs, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return BAD_JSON
    # A value that is not an object is bad JSON for an envelope, repeated keys or not.
    return DUPLICATE_KEY if dup.seen and isinstance(value, dict) else BAD_JSON


@F.pandas_udf(StringType())
def _refusal_reason_udf(texts: pd.Series) -> pd.Series:
    return texts.map(refusal_reason, na_action="ignore")


def refusal_reason_col(text: Column) -> Column:
    """Column form of :func:`refusal_reason`; pass null for texts that parsed."""
    return _refusal_reason_udf(text)
