"""JSON codec for withdrawal messages, as Spark column expressions.

Decoding follows the binding rules of a default object mapper bound to the
four-field withdrawal record:

* the value must be UTF-8 text holding one JSON object with double-quoted
  keys and no bare ``NaN``; text after the object is ignored;
* keys must be among the four fields, matched case-sensitively;
* a missing or null field gives a null string, account 0 or amount 0.0;
* quoted numbers are converted, a fractional account is truncated toward
  zero, the string ``"NaN"`` gives NaN; a numeric name becomes its digits;
* booleans, objects, arrays and non-numeric text are the wrong type, and an
  account outside 32-bit integers overflows;
* a repeated key keeps its last value; the literal ``null`` is skipped.

Everything is built from Spark's own expressions (``from_json`` into
variant fields, ``schema_of_variant``, ``json_object_keys``), so decoding
runs inside whole-stage code generation with one full parse per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tumblecash.schema import ACCEPTED, SKIPPED_NULL, WITHDRAWAL_FIELDS

_CORRUPT = "_corrupt_record"


# Every field is parsed as a variant, which keeps the JSON token type
# (string, number, boolean, object, array or null) next to its value.
_VARIANT_SCHEMA = (
    "name VARIANT, accountNumber VARIANT, amountToWithDraw VARIANT, "
    f"atmLocation VARIANT, {_CORRUPT} STRING"
)

# Parser options matching a strict, default JSON mapper.
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
}

_NUMBER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

# Smallest and greatest doubles whose truncation toward zero is a 32-bit int
# lie strictly between these bounds.
_INT_LOW = -2147483649.0
_INT_HIGH = 2147483648.0


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _as_text(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


# Text that counts as a number when quoted.
_QUOTED_NUMBER = r"^\s*(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\s*$"


# The message up to the brace that ends its object, whose values are all plain.
_FIRST_OBJECT = r'(?s)^\s*\{(?:[^"}]++|"(?:[^"\\]++|\\.)*+")*+\}'


# A message up to the first single quote outside a string, string that does not end, or raw control character.
_STRICT_START = r'''(?s)^(?:[^"'\x00-\x1F]|[\t\n\r]|"(?:[^"\\\x00-\x1F]|\\.)*+")*+'''


def _number_as_written(message: Column, field: str, parsed: Column) -> Column:
    """The digits of a numeric ``field`` as they stand in the message's object, its last value if repeated.

    Where the key is written with escapes, the ``parsed`` text of the number is taken.
    """
    found = F.regexp_extract(
        F.regexp_extract(message, _FIRST_OBJECT, 0), rf'(?s)^.*(?<!\\)"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1
    )
    return F.when(found.try_cast("double") == parsed.try_cast("double"), found).otherwise(parsed)


def _with_known_spelling(message: Column) -> Column:
    """``message`` with every key that is a field's name in other letter case spelled as the field."""
    for field in WITHDRAWAL_FIELDS:
        message = F.regexp_replace(message, rf'(?<!\\)"(?i:{field})"(\s*:)', f'"{field}"$1')
    return message


def decode_messages(df: DataFrame, value_col: str = "value", any_keys: bool = False, account_given: bool = False) -> DataFrame:
    """Add ``outcome`` and the four typed withdrawal fields to ``df``.

    ``outcome`` is ``accepted``, ``skipped_null`` or the first rejection
    reason that applies, in the order: empty, malformed, not_object,
    unknown_key, wrong_type, overflow.  Typed fields are set only on
    accepted rows.  Existing columns named like the fields are replaced.

    With ``any_keys``, a key counts as a field whatever the case of its ASCII
    letters, and other keys are ignored instead of rejected.  With
    ``account_given``, a column of that name says whether the message states
    an account, as opposed to leaving it out or null.

    The work is staged so that each parse, each token type and each numeric
    conversion is computed once per message, whatever filters follow.
    """
    raw = F.col(value_col)
    text = _with_known_spelling(raw.cast("string")) if any_keys else raw.cast("string")
    # The parse runs inside a one-row generator.  A filter on the outcome
    # can then move only down to the generator, never below it: a filter
    # pushed through plain projections would inline the parse into its
    # condition once per reference, parsing each message many times over.
    parsed = F.struct(
        text.alias("_msg_text"),
        F.from_json(text, _VARIANT_SCHEMA, _PARSE_OPTIONS).alias("_msg"),
        F.json_object_keys(text).alias("_keys"),
    )
    staged = df.select("*", F.inline(F.array(parsed)))
    m = F.col("_msg")
    fields = dict(zip(WITHDRAWAL_FIELDS, ("_n", "_a", "_m", "_l")))
    per_field = {}
    for field, tag in fields.items():
        v = m[field]
        per_field[f"{tag}_kind"] = F.when(v.isNotNull(), _kind(v))
        per_field[f"{tag}_text"] = _as_text(v)
    staged = staged.withColumns(
        {
            **per_field,
            "_bad_key": F.lit(False) if any_keys else F.exists(F.col("_keys"), lambda k: ~k.isin(*WITHDRAWAL_FIELDS)),
        }
    )

    def kind(tag: str) -> Column:
        return F.col(f"{tag}_kind")

    def absent(tag: str) -> Column:
        return kind(tag).isNull() | (kind(tag) == F.lit("VOID"))

    def number(tag: str) -> Column:
        return kind(tag).isin(*_NUMBER_KINDS) | kind(tag).startswith("DECIMAL")

    def text_kind(tag: str) -> Column:
        return kind(tag) == F.lit("STRING")

    # Quoted and unquoted numbers alike go through their decimal text, which
    # Spark's string-to-double cast rounds correctly ("NaN" included).
    staged = staged.withColumns(
        {"_a_num": F.col("_a_text").try_cast("double"), "_m_num": F.col("_m_text").try_cast("double")}
    )
    acct_d = F.col("_a_num")
    amount_d = F.col("_m_num")

    def text_ok(tag: str) -> Column:
        return absent(tag) | text_kind(tag) | number(tag)

    def number_ok(tag: str, d: Column) -> Column:
        return absent(tag) | ((number(tag) | (text_kind(tag) & F.col(f"{tag}_text").rlike(_QUOTED_NUMBER))) & d.isNotNull())

    wrong_type = ~(
        text_ok("_n")
        & text_ok("_l")
        & number_ok("_a", acct_d)
        & number_ok("_m", amount_d)
        & ~F.coalesce(~absent("_a") & F.isnan(acct_d), F.lit(False))
    )
    overflow = ~absent("_a") & ~((acct_d > F.lit(_INT_LOW)) & (acct_d < F.lit(_INT_HIGH)))
    t = F.col("_msg_text")
    whole = F.try_parse_json(t)
    corrupt = m[_CORRUPT].isNotNull()
    # A variant can't hold an object that repeats a key, which is valid JSON:
    # inside a field it has the wrong type, inside an array there is no object.
    # Listing the keys reads the object to its end, and would take single quotes and control characters too.
    nested = whole.isNull() & F.json_object_keys(F.regexp_extract(t, _STRICT_START, 0)).isNotNull()

    outcome = (
        F.when(raw.isNull() | (F.octet_length(raw) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(t) | m.isNull(), F.lit("malformed"))
        .when(corrupt & whole.isNull() & ~nested & F.json_array_length(t).isNull(), F.lit("malformed"))
        .when(corrupt & (_kind(whole) == F.lit("VOID")) & t.rlike(r"^\s*null\s*$"), F.lit(SKIPPED_NULL))
        .when(corrupt & ~nested, F.lit("not_object"))
        .when(F.col("_bad_key"), F.lit("unknown_key"))
        .when(corrupt | wrong_type, F.lit("wrong_type"))
        .when(overflow, F.lit("overflow"))
        .otherwise(F.lit(ACCEPTED))
    )
    staged = staged.withColumn("outcome", outcome)
    if account_given:
        staged = staged.withColumn("account_given", ~absent("_a"))
    ok = F.col("outcome") == F.lit(ACCEPTED)
    return staged.withColumns(
        {
            "name": F.when(ok, F.when(number("_n"), _number_as_written(t, "name", F.col("_n_text"))).otherwise(F.col("_n_text"))),
            "accountNumber": F.when(ok, F.when(absent("_a"), F.lit(0)).otherwise(acct_d.cast("int"))),
            "amountToWithDraw": F.when(ok, F.when(absent("_m"), F.lit(0.0)).otherwise(amount_d)),
            "atmLocation": F.when(ok, F.when(number("_l"), _number_as_written(t, "atmLocation", F.col("_l_text"))).otherwise(F.col("_l_text"))),
        }
    ).drop(*[c for c in staged.columns if c.startswith("_") and c not in df.columns])


def withdrawal_json(
    name: Column | str = "name",
    account: Column | str = "accountNumber",
    amount: Column | str = "amountToWithDraw",
    location: Column | str | None = None,
) -> Column:
    """UTF-8 JSON message of one withdrawal or summary, as binary.

    The object has exactly the keys name, accountNumber, amountToWithDraw and
    atmLocation, in that order.  Nulls are written as ``null`` rather than
    omitted; NaN and infinities become the strings ``"NaN"``,
    ``"Infinity"`` and ``"-Infinity"``; non-ASCII text stays UTF-8.  With no
    ``location`` the atmLocation key is written as null, as every window
    summary has it.
    """

    def col(c):
        return F.col(c) if isinstance(c, str) else c

    loc = F.lit(None).cast("string") if location is None else col(location)
    body = F.struct(
        col(name).cast("string").alias("name"),
        col(account).cast("int").alias("accountNumber"),
        col(amount).cast("double").alias("amountToWithDraw"),
        loc.alias("atmLocation"),
    )
    return F.to_json(body, {"ignoreNullFields": "false"}).cast("binary")
