"""Text cleaning and CSV field splitting as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as whitespace when stripping attribute values: the
# ASCII controls tab, line feed, vertical tab, form feed, carriage return
# and the separators 0x1C-0x1F, the space, next line, no-break space,
# ogham space mark, the spaces U+2000-U+200A, line and paragraph
# separators, narrow no-break space, medium mathematical space and the
# ideographic space.
WHITESPACE_CLASS = (r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A"
                    r"\u2028\u2029\u202F\u205F\u3000]")

_OUTER_WHITESPACE = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# One CSV field: a double-quoted field (a doubled quote inside stands for
# one quote) or a run of non-comma characters, each after a comma.
_CSV_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer(c) -> Column:
    """Remove leading and trailing whitespace, Unicode spaces included.

    ``trim`` only removes the ASCII space; this also removes tabs,
    no-break spaces and the other Unicode whitespace characters.
    """
    return F.regexp_replace(_c(c), _OUTER_WHITESPACE, "")


def csv_fields(line) -> Column:
    """Split one CSV line into its fields, as an array of strings.

    Comma separated; a field may be enclosed in double quotes, inside
    which commas do not split and a doubled quote is one quote.  The
    enclosing quotes are removed.  The array size is the field count.
    """
    # A comma in front lets the first field, which may be empty, start like the others.
    raw = F.regexp_extract_all(F.concat(F.lit(","), _c(line)), F.lit(_CSV_FIELD), 1)

    def unquote(x: Column) -> Column:
        quoted = x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
        inner = F.replace(F.substring(x, F.lit(2), F.length(x) - 2),
                          F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(x)

    return F.transform(raw, unquote)
