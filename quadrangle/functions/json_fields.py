"""Typed access to fields of raw JSON request bodies.

Bodies arrive as text written by web forms: numbers may come as numbers or
as digit text, and a field may be absent, JSON null, empty, 0, ``"null"`` or
``"undefined"``.  Parsing into Spark's VARIANT keeps each value's JSON type,
so these rules are plain JVM expressions with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMERIC_PREFIXES = ("BIGINT", "DECIMAL", "DOUBLE", "FLOAT", "INT", "SMALLINT", "TINYINT")


def parse_body(body: str | Column) -> Column:
    """VARIANT of a body; NULL when the text is NULL or not exactly one JSON value.

    Spark's parser stops after the first value and ignores what follows.  The
    body is therefore parsed as the first element of a list that ends with a
    checksum of the body: text after the value breaks the list or moves the
    checksum out of its place.
    """
    b = F.col(body) if isinstance(body, str) else body
    seal = F.xxhash64(b)
    sealed = F.try_parse_json(F.concat(F.lit("["), b, F.lit(","), seal.cast("string"), F.lit("]")))
    # A lambda variable refers to the parsed list twice without parsing it twice.
    return F.transform(F.array(sealed), lambda found: F.when(
        F.try_variant_get(found, "$[1]", "bigint") == seal,
        F.variant_get(found, "$[0]", "variant")))[0]


def is_object(body: str | Column, parsed: Column) -> Column:
    """True when the body is valid JSON whose top level is an object."""
    b = F.col(body) if isinstance(body, str) else body
    return F.coalesce(parsed.isNotNull() & b.rlike(r"^\s*\{"), F.lit(False))


class Field:
    """One top-level field of a parsed body."""

    def __init__(self, parsed: Column, name: str):
        self.name = name
        self.value = F.variant_get(parsed, f"$.{name}", "variant")  # NULL when absent
        self.kind = F.schema_of_variant(self.value)      # VOID for JSON null

    @property
    def absent(self) -> Column:
        return self.value.isNull()

    @property
    def is_null(self) -> Column:
        """Absent or JSON null."""
        return self.absent | (self.kind == "VOID")

    @property
    def is_text(self) -> Column:
        return F.coalesce(self.kind == "STRING", F.lit(False))

    @property
    def is_number(self) -> Column:
        k = self.kind
        cond = F.lit(False)
        for p in NUMERIC_PREFIXES:
            cond = cond | k.startswith(p)
        return F.coalesce(cond, F.lit(False))

    @property
    def is_bool(self) -> Column:
        return F.coalesce(self.kind == "BOOLEAN", F.lit(False))

    @property
    def is_list(self) -> Column:
        return F.coalesce(self.kind.startswith("ARRAY"), F.lit(False))

    @property
    def as_text(self) -> Column:
        """Text as written: strings as they are, numbers in decimal, lists and objects as JSON."""
        nested = F.coalesce(self.kind.startswith("OBJECT") | self.kind.startswith("ARRAY"),
                            F.lit(False))
        return (F.when(self.is_text | self.is_number | self.is_bool,
                       F.try_variant_get(self.value, "$", "string"))
                 .when(nested, F.to_json(self.value)))

    @property
    def text_only(self) -> Column:
        """The value when it is a JSON string, else NULL."""
        return F.when(self.is_text, F.try_variant_get(self.value, "$", "string"))

    @property
    def is_empty_text(self) -> Column:
        return self.is_text & (F.coalesce(self.text_only, F.lit("x")) == "")

    @property
    def is_zero(self) -> Column:
        return self.is_number & (F.coalesce(F.try_variant_get(self.value, "$", "double"),
                                            F.lit(1.0)) == 0.0)

    @property
    def falsy(self) -> Column:
        """Missing in the web forms' sense: absent, null, false, empty text or the number 0.

        The text ``"0"`` and white space are present.
        """
        is_false = self.is_bool & ~F.coalesce(F.try_variant_get(self.value, "$", "boolean"),
                                              F.lit(True))
        return self.is_null | is_false | self.is_empty_text | self.is_zero

    @property
    def whole_number(self) -> Column:
        """The value as a 64-bit whole number, from a JSON integer or digit text; else NULL."""
        num = F.when(self.is_number & self.kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
                     | (self.is_number & self.kind.rlike(r"^DECIMAL\(\d+,0\)$")),
                     F.try_variant_get(self.value, "$", "bigint"))
        txt = self.text_only
        digits = F.when(txt.rlike(r"^[0-9]+$"), txt.try_cast("bigint"))
        return F.coalesce(num, digits)

    @property
    def is_whole_number(self) -> Column:
        return self.whole_number.isNotNull()

    def iso_date(self) -> Column:
        """A text ``yyyy-MM-dd`` that names a real calendar day, as a DATE; else NULL."""
        txt = self.text_only
        return F.when(txt.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                      F.try_to_date(txt, "yyyy-MM-dd"))

    def text_length_over(self, limit: int) -> Column:
        """True when the value, as text, is longer than ``limit`` characters."""
        return F.coalesce(F.length(self.as_text) > limit, F.lit(False))


def field(parsed: Column, name: str) -> Field:
    return Field(parsed, name)
