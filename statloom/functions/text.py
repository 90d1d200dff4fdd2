"""Text and number column functions for profile fields and stats cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker the site prints after a player's position.
POSITION_MARK = "▪"

_INT_RE = r"^[+-]?[0-9]+$"
_FLOAT_RE = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?$"
_GROUPED_RE = r"^([0-9]{1,3}(,[0-9]{3})+|[0-9]+)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c) -> Column:
    """Remove Unicode white space (no-break space included) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def strip_whitespace(c) -> Column:
    """Remove every Unicode white space character, inner ones included."""
    return F.regexp_replace(_col(c), r"(?U)\s+", "")


def clean_position(c) -> Column:
    """Remove every position mark, then trim Unicode white space at both ends."""
    return trim_unicode(F.replace(_col(c), F.lit(POSITION_MARK), F.lit("")))


def parse_height(c) -> Column:
    """The first run of ASCII digits as an integer; null when there is none."""
    return F.regexp_extract(_col(c), r"[0-9]+", 0).try_cast("int")


def _with_trim(x: Column) -> Column:
    return x.withField("t", trim_unicode(x["text"]))


def _with_forms(x: Column) -> Column:
    t = x["t"]
    return (x.withField("int_form", t.rlike(_INT_RE)).withField("float_form", t.rlike(_FLOAT_RE))
            .withField("long", t.try_cast("bigint")))


def _with_kind(x: Column) -> Column:
    return x.withField("kind", (
        F.when(x["text"].isNull(), F.lit("null"))
        .when(x["int_form"] & x["long"].isNotNull(), F.lit("integer"))
        .when(x["int_form"], F.lit("text"))
        .when(x["float_form"], F.lit("float"))
        .otherwise(F.lit("text"))
    ))


def _with_values(x: Column) -> Column:
    k = x["kind"]
    return (x.withField("as_long", F.when(k == "integer", x["long"]))
            .withField("as_double", F.when(k == "float", x["t"].try_cast("double"))))


def coerce_cells(cells: Column) -> Column:
    """Number coercion over an array of structs with a ``text`` field.

    Each struct gains ``kind`` ('integer', 'float', 'text' or 'null', decided after trimming
    white space), ``as_long`` and ``as_double``. Integers beyond 64 bits stay text; thousands
    separators, '1_000', 'nan' and 'inf' are text. The steps are chained ``transform`` calls so
    every intermediate value is computed once per cell.
    """
    for step in (_with_trim, _with_forms, _with_kind, _with_values):
        cells = F.transform(cells, step)
    return F.transform(cells, lambda x: x.dropFields("t", "int_form", "float_form", "long"))


def coerce_number(c) -> Column:
    """A struct (kind, as_long, as_double, as_text) for one text column; see ``coerce_cells``."""
    one = F.get(coerce_cells(F.array(F.struct(_col(c).alias("text")))), 0)
    return F.struct(
        one["kind"].alias("kind"), one["as_long"].alias("as_long"), one["as_double"].alias("as_double"),
        F.when(one["kind"] == "text", one["text"]).alias("as_text"),
    )


def parse_grouped_integer(c) -> Column:
    """Digits with optional thousands commas in groups of three ('1,234') as a BIGINT."""
    t = trim_unicode(c)
    return F.when(t.rlike(_GROUPED_RE), F.replace(t, F.lit(","), F.lit("")).try_cast("bigint"))
