"""Assemble the ``.sql`` files next to the jobs into statements that DuckDB can run over the raw tables.

Each file is a simple reference implementation of one job. It isn't written for scale and shares no code with the
job, so tests can compare their results. A file may reference another by name and may use ``SQL_MACROS``.
"""

import re
from functools import cache
from pathlib import Path

_NUMBER_PATTERN = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"
_SCALED_INTEGER_TEMPLATE = "abs(CAST(CAST({} AS DECIMAL(28,8)) * 100000000 AS HUGEINT))"


def _parse_date_expr(expr: str, regex: str, date_format: str) -> str:
    parsed_date = f"CAST(try_strptime({expr}, '{date_format}') AS DATE)"
    return f"CASE WHEN regexp_full_match({expr}, '{regex}') AND year({parsed_date}) > 0 THEN {parsed_date} END"


def _rounded_division_expr(numerator: str, denominator: str, scale: str) -> str:
    scaled_numerator = _SCALED_INTEGER_TEMPLATE.format(numerator)
    scaled_denominator = _SCALED_INTEGER_TEMPLATE.format(denominator)
    quotient = f"(2 * {scaled_numerator} * {10 ** int(scale)} + {scaled_denominator}) // nullif(2 * {scaled_denominator}, 0)"
    scale_factor = f"0.{'1'.rjust(int(scale), '0')}"
    signed_quotient = (
        f"CAST(sign({numerator}) * sign({denominator}) * ({quotient}) AS DECIMAL(32,0))"
    )
    return f"CAST({signed_quotient} * {scale_factor} AS DECIMAL(28,{scale}))"


# Macros are invoked as $name(arguments). Arguments must not contain parentheses.
SQL_MACROS = {
    "integer": lambda expr: f"CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({expr} AS INT) END",
    "money": lambda expr: f"CASE WHEN regexp_full_match({expr}, {_NUMBER_PATTERN}) THEN TRY_CAST({expr} AS DECIMAL(18,2)) END",
    "percent": lambda expr: f"CASE WHEN regexp_full_match({expr}, {_NUMBER_PATTERN}) THEN TRY_CAST({expr} AS DECIMAL(5,2)) END",
    "year_first": lambda expr: _parse_date_expr(
        expr, "[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"
    ),
    "day_first": lambda expr: _parse_date_expr(
        expr, "[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"
    ),
    "rounded": _rounded_division_expr,
}


def load_statement(name: str) -> str:
    """Load the reference query ``name`` and expand it into a runnable statement."""
    return expand_query(_read_sql_file(name))


def expand_query(query: str) -> str:
    """Prepend the SQL files that ``query`` depends on as CTEs and expand all macros."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in files() and name not in ctes:
                collect_dependencies(_read_sql_file(name))
                ctes[name] = _read_sql_file(name)

    collect_dependencies(query)
    if ctes:
        query = (
            "WITH "
            + ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
            + f"\nFROM (\n{query})"
        )
    return re.sub(
        r"\$(\w+)\(([^()]*)\)",
        lambda match: SQL_MACROS[match[1]](*match[2].split(", ")),
        query,
    )


@cache
def files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}


def _read_sql_file(name: str) -> str:
    return files()[name].read_text(encoding="utf-8")
