"""Ordered validation rules.

A rule set is an ordered list of ``(condition, reason)`` pairs over the parsed
event columns; the first condition that holds gives the row's rejection
reason, and a row that meets none is valid.  Rules are plain Column
expressions, so validation runs inside whole-stage code generation instead of
a Python function per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketpulse.functions.event_time import is_zoned_text, parse_event_time
from marketpulse.functions.schemas import (
    ORDER_FIELDS,
    ORDER_REQUIRED,
    PAYMENT_FIELDS,
    PAYMENT_REQUIRED,
    PAYMENT_STATUSES,
)

Rule = tuple[Column, str]

# Rejection reasons of the read side, exact text.
UNSUPPORTED_VERSION = "unsupported schema version"
AMOUNT_NOT_POSITIVE = "amount must be positive"
INVALID_EVENT_TIME = "invalid event_time"
INVALID_STATUS = "invalid payment status"
AMOUNT_NOT_FINITE = "amount must be finite"

# Write-side contract violations, exact text, in the order they are checked.
EVENT_ID_REQUIRED = "event_id is required"
WRITE_AMOUNT_NOT_POSITIVE = "amount must be positive"
EVENT_TIME_NOT_ZONED = "event_time must be timezone-aware"
WRITE_STATUS_INVALID = "status must be succeeded or failed"


def _missing(field: str, dtype: T.DataType) -> Column:
    """Null, empty text or zero.  White space counts as present."""
    column = F.col(field)
    if isinstance(dtype, T.StringType):
        return column.isNull() | (column == "")
    return column.isNull() | (column == 0)


def read_rules(
    fields: Sequence[tuple[str, T.DataType]],
    required: Sequence[str],
    instant: Column | None = None,
    finite_amounts: bool = False,
    versions: Sequence[int] = (1,),
) -> list[Rule]:
    """Rules 1-4 shared by both event types, in order.  ``versions`` are the
    schema versions that pass.

    ``instant`` is the parsed event_time when the caller has already
    computed it; otherwise the text is parsed here.  NaN and infinite
    amounts are valid by default and make their window's revenue NaN or
    infinite; ``finite_amounts=True`` rejects them right after the sign rule.
    """
    types = dict(fields)
    if instant is None:
        instant = parse_event_time(F.col("event_time"))
    rules: list[Rule] = [(~F.coalesce(F.col("schema_version").isin(*versions), F.lit(False)), UNSUPPORTED_VERSION)]
    rules += [(_missing(name, types[name]), f"missing {name}") for name in required]
    rules.append((F.col("amount") < 0, AMOUNT_NOT_POSITIVE))
    if finite_amounts:
        rules.append((F.isnan("amount") | (F.col("amount") == float("inf")), AMOUNT_NOT_FINITE))
    rules.append((instant.isNull(), INVALID_EVENT_TIME))
    return rules


def order_rules(instant: Column | None = None, finite_amounts: bool = False, versions: Sequence[int] = (1,)) -> list[Rule]:
    return read_rules(ORDER_FIELDS, ORDER_REQUIRED, instant, finite_amounts, versions)


def payment_rules(instant: Column | None = None, finite_amounts: bool = False, versions: Sequence[int] = (1,)) -> list[Rule]:
    return read_rules(PAYMENT_FIELDS, PAYMENT_REQUIRED, instant, finite_amounts, versions) + [
        (~F.col("status").isin(*PAYMENT_STATUSES), INVALID_STATUS)
    ]


def first_failure(rules: Sequence[Rule]) -> Column:
    """The reason of the first rule that holds, else null."""
    chain = None
    for condition, reason in rules:
        chain = F.when(condition, F.lit(reason)) if chain is None else chain.when(condition, F.lit(reason))
    return chain.otherwise(F.lit(None).cast("string"))


def write_contract_rules(with_status: bool) -> list[Rule]:
    """Checks the producer applies before it sends an event.

    Stricter than the read side in two ways: a zero amount is 'not positive'
    here, and zoneless or date-only event_time text is refused.  NaN amounts
    pass, as NaN is never at or below zero.
    """
    rules: list[Rule] = [
        (F.col("event_id").isNull() | (F.col("event_id") == ""), EVENT_ID_REQUIRED),
        (F.col("amount") <= 0, WRITE_AMOUNT_NOT_POSITIVE),
        (~F.coalesce(is_zoned_text(F.col("event_time_text")), F.lit(False)), EVENT_TIME_NOT_ZONED),
    ]
    if with_status:
        rules.append((~F.col("status").isin(*PAYMENT_STATUSES), WRITE_STATUS_INVALID))
    return rules
