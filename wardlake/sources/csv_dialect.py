"""Regular expressions that define the CSV dialect of delivered files.

Fields are comma-delimited. A double-quoted field may contain commas, line feeds and quotes escaped
by doubling. Backslashes are literal, whitespace is not trimmed, and records end in LF or CRLF.
Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
"""

# Field values that are parsed as null.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Text with no unescaped quotes, in multiline and single-line variants.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_QUOTED_LINE_CONTENT = r'(?:[^"\n]++|"")*+'

# A quoted field can span lines only if it is closed within this many characters.
MAX_MULTILINE_CHARS = 1 << 20

# Match the next record. A record spans lines only within a properly closed quoted field,
# so an unclosed quote corrupts one record rather than the rest of the file.
_FIELD_IN_TEXT = rf'(?>(?:"{_QUOTED_LINE_CONTENT}"|(?!"))[^,\n]*+|"(?:[^"]|""){{0,{MAX_MULTILINE_CHARS}}}+")'
NEXT_RECORD = rf'\G(?!\z)([^"\n]*+|(?:{_FIELD_IN_TEXT},)*+(?:{_FIELD_IN_TEXT}\r?|[^\n]*+))(?:\n|\z)'

# Match a record that round-trips through CSV text regardless of the surrounding records.
BYTE_ORDER_MARK = "\ufeff"
REGULAR_RECORD = rf"\A(?!{BYTE_ORDER_MARK})(?:{_FIELD_IN_TEXT},)*+{_FIELD_IN_TEXT}\z"

# Given a record with a comma appended, match the next field, or the whole record if it has no unclosed quote.
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+'
NEXT_FIELD = rf"\G({_FIELD}),"
CLOSED_RECORD = rf"\A(?:{_FIELD},)*+\z"

# Capture the content between a field's enclosing quotes.
QUOTED_PART = rf'\A"({_QUOTED_CONTENT})"'

# Given complete lines from anywhere in a file, test whether they contain an unescaped quote,
# whether the first such quote may close a field, and whether the last may open one.
HAS_QUOTE = rf'\A{_QUOTED_CONTENT}"'
MAY_CLOSE_FIELD = rf"{HAS_QUOTE}(?:,|\r?\n)"
MAY_OPEN_FIELD = rf'"(?<![^,\n]"){_QUOTED_CONTENT}\z'

# Match leading lines up to and including the first that has an unescaped quote and cannot leave a field open.
UNTIL_RECORD_ENDS = rf'\A(?:{_QUOTED_LINE_CONTENT}\n|(?:[^\n]*,)?"{_QUOTED_LINE_CONTENT}\n)*+(?:[^\n]*+\n)?'
