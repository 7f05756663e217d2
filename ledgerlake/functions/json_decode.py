"""Decoding payment and transaction messages.

Each message value is parsed once with ``try_parse_json`` into a Spark
``VARIANT``. A variant keeps JSON numbers exactly (as decimals, or as doubles
only for exponent forms) and records the JSON type of every field, so the
checks below -- "is a JSON string", "a number with at most two decimals" --
are made on the parsed value rather than on the text, and nothing is rounded
before we decide to round it.

Two policies exist:

* **lenient** -- a value that is not a JSON object gives no row; unknown keys
  are ignored; a missing, null or unreadable field becomes null.
* **strict** -- a value must be an object with only the declared keys, each
  once, every field of its declared JSON type. :func:`payment_violations`
  lists the messages that break this, and :func:`decode_payments_strict`
  fails the query on the first one (or skips it).

Decoding runs in two projections: the first extracts, per declared field, its
JSON type, its text and its exact number once per row; the second derives
values and checks from those columns with cheap comparisons. All decoded
columns then come out of one ``inline(array(struct(...)))`` generator.
Besides dropping non-objects without a separate filter, the generator stops
the optimizer from copying the parse into filters pushed below it, so each
message is parsed once however the result is filtered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.schemas import PAYMENT_AMOUNT, TRANSACTION_AMOUNT
from ledgerlake.session import session_conf

#: A string that holds a plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
#: Strict amount text: at most 16 integer digits and at most 2 decimals.
STRICT_DECIMAL = r"^-?[0-9]{1,16}(\.[0-9]{1,2})?\z"
#: Lenient date-time: 'T' or a space, optional fraction, optional zone (none means UTC).
LENIENT_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:?[0-9]{2})?\z"
#: Strict ISO-8601 date-time: 'T', optional fraction, and a 'Z' or '+hh:mm' zone.
STRICT_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
#: A flat JSON object whose own amount is a number with more than two decimals, closing zeros
#: included. What stands before the amount is passed over member by member.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
FINE_AMOUNT = (r'^\s*\{(?:\s*(?!"amount")' + _STRING + r'\s*:\s*(?:' + _STRING + r'|[^",{}\[\]]*+)\s*,)*+'
               r'\s*"amount"\s*:\s*-?[0-9]+\.[0-9]{3,}\s*[,}]')
#: A payment whose members, in any order, all have their declared types, with no escapes in its strings,
#: at most two decimals in its amount and times in UTC: it means the same to every JSON reader.
_GAP, _PLAIN_STRING = r"[ \t\r\n]*+", r'"[^"\\\x00-\x1F]*+"'
_PLAIN_MEMBER = (r'(?:"(?:paymentId|customerId|status)"' + _GAP + ":" + _GAP + _PLAIN_STRING
                 + r'|"amount"' + _GAP + ":" + _GAP + r"-?(?:0|[1-9][0-9]{0,15})(?:\.[0-9]{1,2})?"
                 + r'|"settledAt"' + _GAP + ":" + _GAP + r'"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?Z")')
PLAIN_PAYMENT = rf"^{_GAP}\{{{_GAP}{_PLAIN_MEMBER}{_GAP}(?:,{_GAP}{_PLAIN_MEMBER}{_GAP})*+\}}{_GAP}\z"
_HAS_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})\z"
_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

PAYMENT_KEYS = ["paymentId", "amount", "customerId", "status", "settledAt"]
TRANSACTION_KEYS = ["id", "customerId", "amount", "currency", "status", "createdAt", "settledAt"]

_VARIANT = "_variant"
_TEXT = "_text"
_PLAIN = "_plain"
_PLAIN_SCHEMA = f"paymentId string, amount {PAYMENT_AMOUNT.simpleString()}, customerId string, status string, settledAt string"
_END = "end of message"


# --- extraction --------------------------------------------------------------
#
# Stage one parses each message once and extracts, per declared field, its
# JSON type, its text and (for amounts) its exact number, each computed once
# as a column. Stage two derives values and checks from those columns with
# cheap comparisons. Keeping the stages apart matters: inside ``AND`` and
# ``CASE`` branches Spark cannot share repeated sub-expressions, so deriving
# straight from the variant would repeat the lookups for every check.

def is_object(wrapped: Column, text: Column) -> Column:
    """The message is one JSON object and nothing else.

    The parser would ignore text behind a complete value. So the message is parsed as
    the first element of a list that ends with ``_END``: anything behind the object
    breaks the list or comes before its end.
    """
    whole = F.try_variant_get(wrapped, "$[1]", "string") == F.lit(_END)
    return F.coalesce(whole & F.ltrim(text, F.lit(" \t\n\r")).startswith("{"), F.lit(False))


def _type_col(name: str) -> str:
    return f"_t_{name}"


def _text_col(name: str) -> str:
    return f"_s_{name}"


def _number_col(name: str, target: str) -> str:
    return f"_d_{name}_" + "".join(ch if ch.isalnum() else "_" for ch in target)


def _parse(messages: DataFrame, keep: list[str], allow_duplicate_keys: bool = True) -> DataFrame:
    """Project the message columns to keep, the text and its parsed variant."""
    spark = messages.sparkSession
    flag = "true" if allow_duplicate_keys else "false"
    with session_conf(spark, "spark.sql.variant.allowDuplicateKeys", flag):
        wrapped = F.concat(F.lit("["), F.col("value"), F.lit(f',"{_END}"]'))
        return messages.select(*keep, F.col("value").alias(_TEXT), F.try_parse_json(wrapped).alias(_VARIANT))


def _extract(messages: DataFrame, keep: list[str], fields: list[str],
             numbers: dict[str, list[str]], with_keys: bool = False) -> DataFrame:
    """Stage one: kept columns, ``_object``, and per field its type and text
    (and exact numbers for the fields in ``numbers``, one per target type).
    With ``with_keys`` the top-level keys are listed as sent, duplicates kept, and
    ``_fine_amount`` says whether the amount was written with more than two decimals.

    The object is navigated once: it is cast to a struct of per-field
    sub-variants, and every accessor then reads a small sub-variant.
    """
    parsed = _parse(messages, keep)
    v, text = F.col(_VARIANT), F.col(_TEXT)
    members = "struct<" + ",".join(f"`{name}`:variant" for name in fields) + ">"
    columns = [*[F.col(k) for k in keep], is_object(v, text).alias("_object"),
               F.try_variant_get(v, "$[0]", members).alias("_members")]
    if with_keys:
        columns.append(F.json_object_keys(text).alias("_keys"))
        # Parsed numbers lose their closing zeros.
        columns.append(text.rlike(FINE_AMOUNT).alias("_fine_amount"))
    split = parsed.select(*columns)
    out = [*[F.col(k) for k in keep], F.col("_object")]
    if with_keys:
        out += [F.col("_keys"), F.col("_fine_amount")]
    for name in fields:
        member = F.col("_members").getField(name)
        out.append(F.schema_of_variant(member).alias(_type_col(name)))
        out.append(F.try_variant_get(member, "$", "string").alias(_text_col(name)))
    for name, targets in numbers.items():
        member = F.col("_members").getField(name)
        for target in targets:
            out.append(F.try_variant_get(member, "$", target).alias(_number_col(name, target)))
    return split.select(*out)


# --- stage two: values and checks from extracted columns -------------------

def _is_string(name: str) -> Column:
    return F.col(_type_col(name)) == F.lit("STRING")


def _is_number(name: str) -> Column:
    return F.col(_type_col(name)).rlike(_NUMBER_TYPES)


def is_present(name: str) -> Column:
    """The key is there and its value is not JSON null."""
    t = F.col(_type_col(name))
    return t.isNotNull() & (t != F.lit("VOID"))


def string_field(name: str) -> Column:
    """The field if it is a JSON string, exactly as sent; otherwise null."""
    return F.when(_is_string(name), F.col(_text_col(name)))


def decimal_field(name: str, target: str) -> Column:
    """A JSON number, or a string holding a plain decimal, rounded half up to the
    scale of ``target``; null when it does not fit ``target`` or is anything else."""
    text = F.col(_text_col(name))
    return (F.when(_is_number(name), F.col(_number_col(name, target)))
            .when(_is_string(name) & text.rlike(PLAIN_DECIMAL), text.try_cast(target)))


def datetime_text_to_instant(text: Column, pattern: str = LENIENT_DATETIME) -> Column:
    """Parse date-time text matching ``pattern`` into an instant; text without a
    zone is UTC. Impossible dates and any other text give null."""
    zoned = F.when(text.rlike(_HAS_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(pattern), zoned.try_cast("timestamp"))


def datetime_field(name: str, pattern: str = LENIENT_DATETIME) -> Column:
    return datetime_text_to_instant(string_field(name), pattern)


def _millis(ts: Column) -> Column:
    return F.date_trunc("millisecond", ts)


def first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The code of the first check that holds, or null."""
    reason = None
    for cond, code in checks:
        reason = F.when(cond, F.lit(code)) if reason is None else reason.when(cond, F.lit(code))
    return reason


Fields = list[tuple[str, Column]]


def _expand(extracted: DataFrame, keep: list[str], fields: Fields, guard: Column | None = None,
            skip_when: Column | None = None) -> DataFrame:
    """One output row per object message, none for other values.

    With a ``guard`` (an error text, null when the row is fine) the query fails
    on the first row whose guard is set, whatever columns the consumer reads;
    rows where ``skip_when`` is not null give no output. The generator also
    stops the optimizer from copying the decoding into filters pushed below it.
    """
    slots = [f"_f{i}" for i in range(len(fields))]
    projected = extracted.select(
        *keep, "_object",
        *[column.alias(slot) for (_, column), slot in zip(fields, slots)],
        *([guard.alias("_guard")] if guard is not None else []),
        *([skip_when.alias("_skip")] if skip_when is not None else []),
    )
    struct = F.struct(*[F.col(slot).alias(name) for (name, _), slot in zip(fields, slots)])
    keep_row = F.col("_object") if skip_when is None else F.col("_object") & F.col("_skip").isNull()
    rows = F.when(keep_row, F.array(struct)).otherwise(F.array())
    if guard is not None:
        rows = F.when(F.col("_guard").isNull(), rows).otherwise(F.raise_error(F.col("_guard")))
    return projected.select(*keep, F.inline(rows))


def _flag(extracted: DataFrame, keep: list[str], reason: Column) -> DataFrame:
    """The kept columns of rows whose ``reason`` is set, with the reason."""
    projected = extracted.select(*keep, reason.alias("_reason"))
    rows = F.when(F.col("_reason").isNotNull(),
                  F.array(F.struct(F.col("_reason").alias("reason")))).otherwise(F.array())
    return projected.select(*keep, F.inline(rows))


def object_members(messages: DataFrame, keep: list[str]) -> DataFrame:
    """The ``field`` names of every JSON object with the ``jsonType`` each is written in.

    Values that are not JSON objects give no row. A name that stands in an object more than
    once gives a row for each of its types; only if a nested object repeats a name as well,
    the last one alone counts.
    """
    def json_type(member: Column) -> Column:
        kind = F.lower(F.regexp_extract(F.schema_of_variant(member), "^[A-Z]+", 0))
        return F.when(kind.isin("string", "boolean", "object", "array"), kind).when(kind == "void", "null").otherwise("number")

    objects = _parse(messages, keep).where(is_object(F.col(_VARIANT), F.col(_TEXT)))
    # Unlike a variant, a map from JSON keeps repeated names, but it is null where a nested object has some.
    names = "map<string,variant>"
    by_name = F.coalesce(F.from_json(_TEXT, names), F.try_variant_get(F.col(_VARIANT), "$[0]", names))
    members = F.transform(F.map_entries(by_name),
                          lambda m: F.struct(m["key"].alias("field"), json_type(m["value"]).alias("jsonType")))
    return objects.select(*keep, F.inline(F.array_distinct(members)))


# --- lenient decoding -------------------------------------------------------

_TRANSACTION_NUMBERS = {"amount": [TRANSACTION_AMOUNT.simpleString()]}
_PAYMENT_NUMBERS = {"amount": [PAYMENT_AMOUNT.simpleString()]}


def transaction_fields() -> Fields:
    """Lenient transaction columns, in the declared table order."""
    return [
        ("id", string_field("id")),
        ("status", string_field("status")),
        ("createdAt", _millis(datetime_field("createdAt"))),
        ("settledAt", _millis(datetime_field("settledAt"))),
        ("customerId", string_field("customerId")),
        ("currency", string_field("currency")),
        ("amount", decimal_field("amount", TRANSACTION_AMOUNT.simpleString())),
    ]


def payment_fields() -> Fields:
    """Lenient payment columns, in the declared record order."""
    return [
        ("paymentId", string_field("paymentId")),
        ("amount", decimal_field("amount", PAYMENT_AMOUNT.simpleString())),
        ("customerId", string_field("customerId")),
        ("status", string_field("status")),
        ("settledAt", _millis(datetime_field("settledAt"))),
    ]


def decode_transactions(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Leniently decode transaction messages into the declared transaction columns.

    ``messages`` has a string ``value`` column (plus any columns named in
    ``keep``, by default ``partition`` and ``offset``). Values that are not JSON
    objects give no row. Duplicate keys keep the last value, as JSON readers do.
    """
    keep = ["partition", "offset"] if keep is None else keep
    extracted = _extract(messages, keep, TRANSACTION_KEYS, _TRANSACTION_NUMBERS)
    return _expand(extracted, keep, transaction_fields())


def decode_payments(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Leniently decode payment messages into payment columns (see :func:`decode_transactions`).

    Most messages are plain (:data:`PLAIN_PAYMENT`), so that reading them by the schema gives the
    same values for a fraction of the time. Only the others are parsed into a variant.
    """
    keep = ["partition", "offset"] if keep is None else keep
    value = F.col("value")
    sorted_out = messages.select(*keep, value, value.rlike(PLAIN_PAYMENT).alias(_PLAIN))
    read = sorted_out.select(*keep, F.from_json(F.when(F.col(_PLAIN), value), _PLAIN_SCHEMA).alias(_PLAIN),
                             F.when(~F.col(_PLAIN), value).alias("value"))
    extracted = _extract(read, [*keep, _PLAIN], PAYMENT_KEYS, _PAYMENT_NUMBERS)
    is_plain = F.col(_PLAIN).isNotNull()
    plain = {name: F.col(_PLAIN)[name] for name in PAYMENT_KEYS}
    plain["settledAt"] = _millis(plain["settledAt"].try_cast("timestamp"))
    fields = [(name, F.when(is_plain, plain[name]).otherwise(column)) for name, column in payment_fields()]
    return _expand(extracted.withColumn("_object", is_plain | F.col("_object")), keep, fields)


def transaction_reject_reason() -> Column:
    """Why lenient decoding skips or partly loses a transaction message, or null.

    ``not_object`` when the value is not a JSON object; ``bad_field`` when one of
    the declared keys has a non-null value that decodes to null.
    """
    checks = [(~F.col("_object"), "not_object")]
    checks += [(is_present(name) & column.isNull(), "bad_field") for name, column in transaction_fields()]
    return first_reason(checks)


def transaction_rejects(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages that lenient decoding skips or partly loses, unchanged, with a ``reason``."""
    keep = ["partition", "offset"] if keep is None else keep
    cols = list(dict.fromkeys([*keep, "value"]))
    extracted = _extract(messages, cols, TRANSACTION_KEYS, _TRANSACTION_NUMBERS)
    return _flag(extracted, cols, transaction_reject_reason())


# --- strict decoding --------------------------------------------------------

_EXACT = "decimal(38,18)"
_STRICT_NUMBERS = {"amount": [PAYMENT_AMOUNT.simpleString(), _EXACT]}


def _strict_amount_ok() -> Column:
    exact = F.col(_number_col("amount", _EXACT))
    number_ok = exact.isNotNull() & (exact == F.round(exact, 2)) & (F.abs(exact) < F.lit(10 ** 16)) & ~F.col("_fine_amount")
    text = F.col(_text_col("amount"))
    return (F.when(~is_present("amount"), F.lit(True))
            .when(_is_number("amount"), number_ok)
            .when(_is_string("amount"), text.rlike(STRICT_DECIMAL))
            .otherwise(F.lit(False)))


def payment_schema_violation() -> Column:
    """Why a payment message breaks the strict payment schema, or null.

    Unknown and repeated keys are seen in the top-level keys as sent.
    """
    keys = F.col("_keys")
    unknown = F.size(F.array_except(keys, F.array(*[F.lit(k) for k in PAYMENT_KEYS]))) > 0
    repeated = F.size(keys) != F.size(F.array_distinct(keys))
    checks = [
        (~F.col("_object"), "not_object"),
        (repeated, "duplicate_key"),
        (unknown, "unknown_key"),
    ]
    for name in ("paymentId", "customerId", "status"):
        checks.append((is_present(name) & ~_is_string(name), f"bad_{name}"))
    checks.append((~_strict_amount_ok(), "bad_amount"))
    checks.append((is_present("settledAt") & datetime_field("settledAt", STRICT_DATETIME).isNull(),
                   "bad_settledAt"))
    return first_reason(checks)


def settled_incomplete() -> Column:
    """A settled payment that lacks a customer, an amount or an event time, which
    the volume job cannot place in a window."""
    settled = string_field("status") == F.lit("Settled")
    missing = ~is_present("customerId") | ~is_present("amount") | ~is_present("settledAt")
    return F.coalesce(settled & missing, F.lit(False))


def strict_payment_fields() -> Fields:
    """Payment columns of a message that passed :func:`payment_schema_violation`."""
    return [
        ("paymentId", string_field("paymentId")),
        ("amount", decimal_field("amount", PAYMENT_AMOUNT.simpleString())),
        ("customerId", string_field("customerId")),
        ("status", string_field("status")),
        ("settledAt", datetime_field("settledAt", STRICT_DATETIME)),
    ]


def strict_violation_reason(for_volume_job: bool) -> Column:
    reason = payment_schema_violation()
    if for_volume_job:
        reason = F.coalesce(reason, F.when(settled_incomplete(), F.lit("settled_incomplete")))
    return reason


def _extract_strict(messages: DataFrame, keep: list[str]) -> DataFrame:
    return _extract(messages, keep, PAYMENT_KEYS, _STRICT_NUMBERS, with_keys=True)


def payment_violations(messages: DataFrame, keep: list[str] | None = None,
                       for_volume_job: bool = True) -> DataFrame:
    """Every message that breaks strict payment decoding, unchanged, with a ``reason``.

    With ``for_volume_job`` a settled payment without customer, amount or event
    time also counts, since it stops the payment-volume job.
    """
    keep = ["partition", "offset"] if keep is None else keep
    cols = list(dict.fromkeys([*keep, "value"]))
    return _flag(_extract_strict(messages, cols), cols, strict_violation_reason(for_volume_job))


def decode_payments_strict(messages: DataFrame, keep: list[str] | None = None,
                           for_volume_job: bool = False, on_violation: str = "fail") -> DataFrame:
    """Strictly decode payment messages.

    With ``on_violation="fail"`` the query fails on the first bad message, and
    the error names the message position and the reason; with ``"skip"`` bad
    messages give no row (list them with :func:`payment_violations`). With
    ``for_volume_job`` a settled payment without customer, amount or event
    time counts as bad as well.
    """
    if on_violation not in ("fail", "skip"):
        raise ValueError("on_violation must be 'fail' or 'skip'")
    keep = ["partition", "offset"] if keep is None else keep
    extracted = _extract_strict(messages, keep)
    reason = strict_violation_reason(for_volume_job)
    if on_violation == "skip":
        return _expand(extracted, keep, strict_payment_fields(), skip_when=reason)
    where = F.concat_ws(" ", *[F.concat(F.lit(f"{k}="), F.col(k).cast("string")) for k in keep])
    guard = F.when(reason.isNotNull(),
                   F.concat(F.lit("invalid payment message ("), reason, F.lit(") at "), where))
    return _expand(extracted, keep, strict_payment_fields(), guard=guard)
