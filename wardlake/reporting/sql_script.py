"""Run standard SQL against catalog tables and views, and save each statement's result."""

from __future__ import annotations

import re
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wardlake.functions.columns import quoted
from wardlake.operators.moments import correlation_sql
from wardlake.session import child_session
from wardlake.sources.store import Store, StoredTable

# Semicolons and keywords have no special meaning inside comments, string literals and quoted identifiers.
_COMMENT_OR_QUOTED = r"""--[^\n]*|/\*.*?\*/|'(?:[^']|'')*'|"(?:[^"]|"")*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT_OR_QUOTED}|[^;])+", re.DOTALL)
_ONLY_COMMENTS = re.compile(r"(?>--[^\n]*|/\*.*?\*/|\s)*", re.DOTALL)
_NAME_COMMENT = re.compile(r"^\s*--\s*name:\s*(\w+)", re.MULTILINE)

# These patterns match one nesting level, with quoted and parenthesised fragments replaced by numbered placeholders.
_PLACEHOLDER = r"\0\d+\0"
_INNERMOST_PARENS = re.compile(r"\(([^()]*)\)")
_CORR = re.compile(
    rf"\bCORR\s*({_PLACEHOLDER})((?:\s*FILTER\s*{_PLACEHOLDER})?(?:\s*OVER\b\s*(?:{_PLACEHOLDER}|\w+))?)",
    re.IGNORECASE,
)
_AFTER_SORT_KEYS = (
    rf"\b(?:LIMIT|OFFSET|ROWS|RANGE)\b\s*(?:\d|{_PLACEHOLDER}|(?:ALL|BETWEEN|UNBOUNDED|CURRENT|INTERVAL)\b)"
    r"|\bWINDOW\s+\w+\s+AS\b|\Z"
)
_SORT_KEYS = re.compile(
    rf"(\bORDER\s+BY\b)(.+?)(?={_AFTER_SORT_KEYS}|;)", re.DOTALL | re.IGNORECASE
)
_NULL_ORDER = re.compile(r"\bNULLS\s+(FIRST|LAST)\s*\Z", re.IGNORECASE)
_BARE_VARCHAR = re.compile(r"\bAS\s+VARCHAR\s*\Z", re.IGNORECASE)


def metrics_script() -> str:
    """Return the SQL script that computes the four standard metrics from the provider and performance tables."""
    return (
        resources.files(__package__)
        .joinpath("standard_metrics.sql")
        .read_text(encoding="utf-8")
    )


def split_statements(script: str) -> dict[str, str]:
    """Split a script into statements keyed by their ``-- name: ...`` comment, defaulting to ``statement_<n>``."""
    texts = [
        text.strip()
        for text in _STATEMENT.findall(script)
        if not _ONLY_COMMENTS.fullmatch(text)
    ]
    statements = {}
    for index, text in enumerate(texts, start=1):
        name = (
            match[1] if (match := _NAME_COMMENT.search(text)) else f"statement_{index}"
        )
        if name in statements:
            raise ValueError(f"two statements are named {name}")
        statements[name] = text
    return statements


def to_spark_dialect(statement: str) -> str:
    """Translate standard SQL to Spark SQL so that scripts written for other engines run unchanged.

    Double quotes delimit identifiers, not strings. Backslashes in string literals are not escapes. Casts to
    ``VARCHAR`` need no length. Nulls sort last in results and windows unless the sort key specifies otherwise.
    ``CORR`` returns null instead of raising when either input is constant. Parenthesised expressions are
    rewritten innermost first, so these rules apply at any nesting depth.
    """
    fragments: dict[str, str] = {}

    def add_placeholder(text: str) -> str:
        fragments[placeholder := f"\0{len(fragments)}\0"] = text
        return placeholder

    def rewrite_level(text: str) -> str:
        text = _CORR.sub(rewrite_corr, _BARE_VARCHAR.sub("AS STRING", text))
        return _SORT_KEYS.sub(
            lambda match: match[1]
            + ",".join(map(_with_null_order, match[2].split(","))),
            text,
        )

    def rewrite_corr(match: re.Match) -> str:
        arguments = fragments[match[1]][1:-1].split(",")
        is_call = fragments[match[1]].startswith("(") and len(arguments) == 2
        return (
            add_placeholder(correlation_sql(*arguments, match[2]))
            if is_call
            else match[0]
        )

    def expand_placeholders(text: str) -> str:
        return re.sub(
            _PLACEHOLDER, lambda match: expand_placeholders(fragments[match[0]]), text
        )

    if "\0" in statement:
        raise ValueError("a statement cannot hold the character NUL")
    text = re.sub(
        _COMMENT_OR_QUOTED,
        lambda match: (
            " " if match[0][0] in "-/" else add_placeholder(_convert_quoting(match[0]))
        ),
        statement,
        flags=re.S,
    )
    while _INNERMOST_PARENS.search(text):
        text = _INNERMOST_PARENS.sub(
            lambda match: add_placeholder(f"({rewrite_level(match[1])})"), text
        )
    return expand_placeholders(rewrite_level(text))


def _convert_quoting(text: str) -> str:
    if text.startswith('"'):
        return quoted(text[1:-1].replace('""', '"'))
    if text.startswith("'"):
        return "'" + text[1:-1].replace("\\", "\\\\").replace("''", "\\'") + "'"
    return text


def _with_null_order(sort_key: str) -> str:
    return sort_key if _NULL_ORDER.search(sort_key) else f"{sort_key} NULLS LAST "


def run_statement(spark: SparkSession, statement: str) -> DataFrame:
    """Return a statement's result as a typed, lazy DataFrame. Invalid SQL raises instead of returning no rows."""
    return spark.sql(to_spark_dialect(statement))


def run_query(
    spark: SparkSession, statement: str, database: str, output_path: str
) -> DataFrame:
    """Run a statement against ``database``, save the full result to ``output_path``, and read it back in order."""
    session = child_session(spark)
    session.catalog.setCurrentDatabase(database)
    StoredTable(session, output_path).replace(run_statement(session, statement))
    return (
        StoredTable(spark, output_path)
        .read()
        .orderBy("_metadata.file_name", "_metadata.row_index")
    )


def run_script(
    spark: SparkSession, script: str, output_path: str
) -> dict[str, DataFrame]:
    """Save each statement's result under its name in ``output_path`` and return the saved tables.

    All statements are analysed before any result is written, so nothing is published if a name fails to resolve.
    """
    store = Store(spark, output_path, prefix="")
    return store.replace_tables(
        {
            name: run_statement(spark, text)
            for name, text in split_statements(script).items()
        }
    )
